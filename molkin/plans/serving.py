"""Publish a data mart that can be opened for SQL from its path alone and updated incrementally.

The mart stores its inputs (top-N lists, properties and dictionary) alongside the dimension and fact tables,
because the views and subsequent loads need them. Each change to these tables is committed atomically.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molkin.plans.dictionary import DICTIONARY, merge_dictionary
from molkin.plans.extraction import PROPERTIES, extract
from molkin.plans.mart import (
    DIMENSION,
    FACTS,
    LIPOPHILICITY_VIEW,
    MEAN_SIMILARITY_VIEW,
    RefreshResult,
    build_mart,
    merge_molecules,
    register_view,
    register_views,
    read_mart,
    read_mart_inputs,
)
from molkin.plans.score_lists import TOP_LISTS
from molkin.registry import job
from molkin.schemas import DIMENSION_COLUMNS
from molkin.session import run_concurrently
from molkin.sources.tables import read_table
from molkin.sources.warehouse import Warehouse

_INPUT_TABLES = (TOP_LISTS, PROPERTIES.table, DICTIONARY)
_ATTRIBUTES = [
    name for name in DIMENSION_COLUMNS if name not in ("molecule_key", "molecule_id")
]

SOURCE_OVERVIEW = f"""
WITH as_source AS (
    SELECT source_molecule_key AS molecule_key, count(*) AS n_facts,
        min(struct(-tanimoto_similarity, molecule_id))
            FILTER (WHERE tanimoto_similarity BETWEEN 0 AND 1 AND source_molecule_key != target_molecule_key) AS best
    FROM {FACTS} JOIN {DIMENSION} ON molecule_key = target_molecule_key
    GROUP BY source_molecule_key
), as_target AS (
    SELECT target_molecule_key AS molecule_key, count(*) AS n_as_target FROM {FACTS} GROUP BY target_molecule_key
), molecules AS (
    SELECT * FROM {DIMENSION} LEFT JOIN as_source USING (molecule_key) LEFT JOIN as_target USING (molecule_key)
)
SELECT origin_molecule_id, molecule_type, alogp, mean_similarity, avg_lipophilicity_difference,
    zeroifnull(n_facts) AS n_facts, zeroifnull(n_as_target) AS n_as_target, best.molecule_id AS best_target_id
FROM {MEAN_SIMILARITY_VIEW}
LEFT JOIN {LIPOPHILICITY_VIEW} USING (origin_molecule_id)
LEFT JOIN molecules ON molecule_id = origin_molecule_id
"""


def publish_mart(
    top_lists: DataFrame,
    properties: DataFrame,
    dictionary: DataFrame,
    warehouse: Warehouse,
) -> None:
    """Atomically write a new mart and its three input tables."""
    inputs = top_lists, properties, dictionary
    with warehouse.all_or_nothing() as txn:
        input_writes = (
            partial(txn.table(name).replace, df)
            for name, df in zip(_INPUT_TABLES, inputs)
        )
        run_concurrently(
            warehouse.spark, partial(build_mart, *inputs, txn), *input_writes
        )


def open_mart(spark: SparkSession, mart_dir: str) -> None:
    """Register a published mart's dimension, facts and both views for Spark SQL without computing them."""
    warehouse = Warehouse(spark, mart_dir)
    for df, name in zip(read_mart(warehouse), (DIMENSION, FACTS)):
        register_view(df, name)
    register_views(
        warehouse.table(TOP_LISTS).read(), warehouse.table(PROPERTIES.table).read()
    )


def apply_load(raw_df: DataFrame, warehouse: Warehouse) -> RefreshResult:
    """Merge raw rows into a published mart's dictionary and properties, then refresh its dimension and facts."""
    old_mart, (top_lists, properties, dictionary) = read_mart(warehouse), (
        warehouse.table(name).read() for name in _INPUT_TABLES
    )
    with warehouse.all_or_nothing() as txn:
        updated_tables = run_concurrently(
            warehouse.spark,
            lambda: extract(raw_df, {PROPERTIES.table: properties}, txn).tables[
                PROPERTIES.table
            ],
            lambda: txn.table(DICTIONARY)
            .replace(merge_dictionary(dictionary, raw_df))
            .rows,
        )
        return merge_molecules(old_mart, top_lists, *updated_tables, txn)


def _ensure_published(data_dir: str, warehouse: Warehouse) -> Warehouse:
    """Publish the mart and its input tables from ``data_dir`` if they are missing, and return the warehouse."""
    if not warehouse.table(FACTS).exists():
        publish_mart(*read_mart_inputs(warehouse.spark, data_dir), warehouse)
    for table in map(warehouse.table, _INPUT_TABLES):
        if not table.exists():
            table.replace(read_table(warehouse.spark, data_dir, table.name))
    return warehouse


@job
def reopen_mart_for_sql(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register the mart for SQL, publishing it first if needed, and query a summary of each source molecule.

    Returns each source's type, ``alogp``, metrics from both views, fact counts as source and as target, and
    most similar target other than itself.
    """
    open_mart(spark, _ensure_published(data_dir, Warehouse(spark, output_dir)).root)
    return spark.sql(SOURCE_OVERVIEW)


@job
def apply_load_to_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load raw rows into the mart, preserving existing surrogate keys.

    Publishes the mart first if needed. Returns the updated dimension with each molecule's change type and
    number of new facts as a source. Also registers the updated mart and views for Spark SQL.
    """
    warehouse = _ensure_published(data_dir, Warehouse(spark, output_dir))
    old_dimension = read_mart(warehouse).dimension
    mart, max_old_key = apply_load(
        read_table(spark, data_dir, "molecule_raw"), warehouse
    )
    open_mart(spark, warehouse.root)

    attributes = F.struct(*_ATTRIBUTES)
    old_dimension = old_dimension.select(
        "molecule_key",
        F.col("molecule_key").alias("previous_key"),
        attributes.alias("earlier"),
    )
    new_facts = mart.facts.filter(F.col("similarity_key") > max_old_key)
    new_fact_counts = new_facts.groupBy(
        F.col("source_molecule_key").alias("molecule_key")
    ).count()
    action = F.when(F.isnull("previous_key"), "added").when(
        F.col("earlier") == attributes, "unchanged"
    )
    return (
        mart.dimension.join(old_dimension, "molecule_key", "left")
        .join(new_fact_counts, "molecule_key", "left")
        .withColumns(
            {
                "action": action.otherwise("changed"),
                "n_new_facts": F.zeroifnull("count"),
            }
        )
        .select(
            "molecule_key",
            "previous_key",
            "molecule_id",
            *_ATTRIBUTES,
            "action",
            "n_new_facts",
        )
    )
