"""The star schema: a molecule dimension, a similarity fact table with two foreign keys to it, and two views.

Both tables in a build share a tag, and the fact table is committed last. Readers load the latest facts
and the dimension with the same tag, so an interrupted build or refresh leaves the previous mart intact.
"""

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molkin.files import Written
from molkin.frames import conform_to_schema
from molkin.functions.numbers import rounded_mean
from molkin.operators.constraints import (
    find_conflicting_values,
    enforce_constraints,
    find_foreign_key_violations,
    find_key_violations,
)
from molkin.operators.ranking import with_dense_key
from molkin.operators.skew import join_source_and_target, salted_join
from molkin.operators.staging import stage
from molkin.plans.dictionary import deduplicate_dictionary
from molkin.plans.score_history import get_latest_top_k
from molkin.plans.score_lists import as_similarities
from molkin.registry import job
from molkin.schemas import DIMENSION_COLUMNS, FACT_COLUMNS, TIE_FLAG
from molkin.session import run_concurrently
from molkin.sources.tables import read_table, read_tables
from molkin.sources.warehouse import Warehouse

DIMENSION = "dim_molecules"
FACTS = "fact_molecule_similarities"
MEAN_SIMILARITY_VIEW = "mol_similarity_averages"
LIPOPHILICITY_VIEW = "molecule_lipophilicity_comparisons"

_MOLECULE_FOREIGN_KEYS = ("source_molecule_key", "target_molecule_key")
_FACT_VALUES = ("source_id", "target_id", "tanimoto_similarity", TIE_FLAG)


class Mart(NamedTuple):
    """A dimension table and the fact table that references it."""

    dimension: DataFrame
    facts: DataFrame

    def facts_with(self, *attributes: str) -> DataFrame:
        """Join both molecules' ids and the given dimension columns onto the facts, as ``source_*`` and ``target_*``."""
        molecules = self.dimension.select("molecule_key", "molecule_id", *attributes)
        return join_source_and_target(self.facts, molecules, key="molecule_key")


class RefreshResult(NamedTuple):
    """A refreshed mart. Newly inserted facts have a key greater than ``last_old_key``."""

    mart: Mart
    last_old_key: int


def read_mart(warehouse: Warehouse) -> Mart:
    """Read the latest fact table and the dimension from the same build."""
    facts = warehouse.table(FACTS)
    tag = facts.last_tag()
    return Mart(warehouse.table(DIMENSION).read(as_of=tag), facts.read(as_of=tag))


def get_referenced_ids(similarities: DataFrame) -> DataFrame:
    """Return each distinct non-null ``molecule_id`` that appears as a source or target."""
    molecule_ids = similarities.select(
        F.explode(F.array("source_id", "target_id")).alias("molecule_id")
    )
    return molecule_ids.filter("molecule_id is not null").distinct()


def get_dimension_candidates(properties: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return the molecules eligible for the dimension: those with properties and a dictionary entry."""
    return properties.join(
        deduplicate_dictionary(dictionary, "molecule_type"), "molecule_id"
    )


def build_dimension(
    lists: DataFrame, properties: DataFrame, dictionary: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write the dimension for the molecules in ``lists``, with surrogate keys from 1, and report type conflicts."""
    molecules = _build_dimension_rows(lists, properties, dictionary)
    conflicts = find_conflicting_values(
        dictionary, "molecule_dictionary", "molecule_id", "molecule_type", "one_type"
    )
    dimension, quarantined = run_concurrently(
        warehouse.spark,
        lambda: _write_dimension(with_dense_key(molecules, "molecule_key"), warehouse),
        lambda: warehouse.quarantine("molecule_types").replace(conflicts),
    )
    warehouse.report(
        "build_dimension",
        n_molecules=dimension.n_rows,
        n_conflicting_types=quarantined.n_rows,
    )
    return dimension.rows


def build_mart(
    lists: DataFrame, properties: DataFrame, dictionary: DataFrame, warehouse: Warehouse
) -> Mart:
    """Build the mart from scratch. Pairs with a molecule missing from the dimension are dropped and counted."""
    warehouse = _with_build_tag(warehouse)
    dimension, n_pairs = run_concurrently(
        warehouse.spark,
        lambda: build_dimension(lists, properties, dictionary, warehouse),
        lists.count,
    )
    facts = _write_facts(_build_fact_rows(lists, dimension), dimension, warehouse)
    warehouse.report(
        "build_facts", n_facts=facts.n_rows, n_pairs_left_out=n_pairs - facts.n_rows
    )
    return Mart(dimension, facts.rows)


def merge_lists(
    existing_mart: Mart,
    lists: DataFrame,
    properties: DataFrame,
    dictionary: DataFrame,
    warehouse: Warehouse,
) -> RefreshResult:
    """Replace the facts of every source in ``lists``. Existing molecules keep their keys; new ones get higher keys."""
    warehouse = _with_build_tag(warehouse)
    max_molecule_key, max_fact_key = _get_max_keys(existing_mart)
    new_molecules = _build_dimension_rows(lists, properties, dictionary).join(
        existing_mart.dimension, "molecule_id", "left_anti"
    )
    merged_molecules = existing_mart.dimension.unionByName(
        with_dense_key(new_molecules, "molecule_key", after=max_molecule_key)
    )
    dimension = _write_dimension(merged_molecules, warehouse).rows

    sources = lists.selectExpr("source_id as molecule_id").distinct()
    rescored_keys = dimension.join(sources, "molecule_id").selectExpr(
        "molecule_key as source_molecule_key"
    )
    unchanged_facts = salted_join(
        existing_mart.facts, rescored_keys, "source_molecule_key", "left_anti"
    )
    facts = _write_facts(
        unchanged_facts.unionByName(_build_fact_rows(lists, dimension, max_fact_key)),
        dimension,
        warehouse,
    )
    warehouse.report("merge_lists", n_facts=facts.n_rows)
    return RefreshResult(Mart(dimension, facts.rows), max_fact_key)


def merge_molecules(
    existing_mart: Mart,
    lists: DataFrame,
    properties: DataFrame,
    dictionary: DataFrame,
    warehouse: Warehouse,
) -> RefreshResult:
    """Upsert the dimension of a mart built from ``lists``, and backfill facts previously dropped for missing data.

    Existing molecules and facts keep their keys; new ones get higher keys.
    """
    warehouse = _with_build_tag(warehouse)
    max_molecule_key, max_fact_key = _get_max_keys(existing_mart)
    existing_keys = existing_mart.dimension.select("molecule_id", "molecule_key")
    molecules = stage(
        _build_dimension_rows(lists, properties, dictionary).join(
            existing_keys, "molecule_id", "left"
        )
    )
    new_molecules = with_dense_key(
        molecules.filter("molecule_key is null").drop("molecule_key"),
        "molecule_key",
        max_molecule_key,
    )
    unchanged_molecules = existing_mart.dimension.join(
        molecules, "molecule_id", "left_anti"
    )
    merged_molecules = unchanged_molecules.unionByName(
        molecules.filter("molecule_key is not null")
    ).unionByName(new_molecules)
    dimension = _write_dimension(merged_molecules, warehouse).rows

    pairs = join_source_and_target(
        lists, dimension.select("molecule_id", "molecule_key")
    )
    new_facts = _assign_fact_keys(
        pairs.filter(F.greatest(*_MOLECULE_FOREIGN_KEYS) > max_molecule_key),
        max_fact_key,
    )
    facts = _write_facts(
        existing_mart.facts.unionByName(new_facts), dimension, warehouse
    )
    warehouse.report("merge_molecules", n_facts=facts.n_rows)
    return RefreshResult(Mart(dimension, facts.rows), max_fact_key)


def compute_mean_similarities(similarities: DataFrame) -> DataFrame:
    """Compute the mean of each source's finite similarities, rounded to four decimals."""
    origin_id = F.col("source_id").alias("origin_molecule_id")
    return similarities.groupBy(origin_id).agg(
        rounded_mean(F.col("tanimoto_similarity")).alias("mean_similarity")
    )


def compute_lipophilicity_differences(
    similarities: DataFrame, properties: DataFrame
) -> DataFrame:
    """Compute the mean absolute ``alogp`` difference between each source and its targets, where both have properties."""
    difference = F.abs(F.col("target_alogp") - F.col("source_alogp"))
    return (
        join_source_and_target(similarities, properties.select("molecule_id", "alogp"))
        .groupBy(F.col("source_id").alias("origin_molecule_id"))
        .agg(rounded_mean(difference).alias("avg_lipophilicity_difference"))
    )


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view and return it."""
    df.createOrReplaceTempView(name)
    return df


def register_views(
    similarities: DataFrame, properties: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Register both views over the given similarities and return their DataFrames."""
    return (
        register_view(compute_mean_similarities(similarities), MEAN_SIMILARITY_VIEW),
        register_view(
            compute_lipophilicity_differences(similarities, properties),
            LIPOPHILICITY_VIEW,
        ),
    )


def read_mart_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(
        spark,
        data_dir,
        "molecule_similarities",
        "compound_properties",
        "molecule_dictionary",
    )


def _with_build_tag(warehouse: Warehouse) -> Warehouse:
    return warehouse.tagged(warehouse.tag or uuid.uuid4().hex[:12])


def _build_dimension_rows(
    lists: DataFrame, properties: DataFrame, dictionary: DataFrame
) -> DataFrame:
    referenced = get_dimension_candidates(properties, dictionary).join(
        get_referenced_ids(lists), "molecule_id", "left_semi"
    )
    return conform_to_schema(
        referenced,
        {
            name: dtype
            for name, dtype in DIMENSION_COLUMNS.items()
            if name != "molecule_key"
        },
    )


def _build_fact_rows(
    lists: DataFrame, dimension: DataFrame, key_offset: int = 0
) -> DataFrame:
    return _assign_fact_keys(
        join_source_and_target(lists, dimension.select("molecule_id", "molecule_key")),
        key_offset,
    )


def _assign_fact_keys(pairs: DataFrame, key_offset: int) -> DataFrame:
    return with_dense_key(
        pairs.select(*_MOLECULE_FOREIGN_KEYS, "tanimoto_similarity", TIE_FLAG),
        "similarity_key",
        key_offset,
    )


def _write_dimension(molecules: DataFrame, warehouse: Warehouse) -> Written:
    def validate_keys(written: DataFrame) -> None:
        enforce_constraints(
            *(
                find_key_violations(written, DIMENSION, key)
                for key in ("molecule_key", "molecule_id")
            )
        )

    return warehouse.table(DIMENSION).replace(
        conform_to_schema(molecules, DIMENSION_COLUMNS), validate_keys
    )


def _write_facts(
    facts: DataFrame, dimension: DataFrame, warehouse: Warehouse
) -> Written:
    def validate_keys(written: DataFrame) -> None:
        fk_violations = (
            find_foreign_key_violations(written, FACTS, key, dimension, "molecule_key")
            for key in _MOLECULE_FOREIGN_KEYS
        )
        enforce_constraints(
            find_key_violations(written, FACTS, "similarity_key"), *fk_violations
        )

    return warehouse.table(FACTS).replace(
        conform_to_schema(facts, FACT_COLUMNS), validate_keys
    )


def _get_max_keys(mart: Mart) -> list[int]:
    return run_concurrently(
        mart.facts.sparkSession,
        lambda: mart.dimension.agg(F.max("molecule_key")).first()[0] or 0,
        lambda: mart.facts.agg(F.max("similarity_key")).first()[0] or 0,
    )


@job
def build_dim_molecules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the mart's dimension: every referenced molecule that has properties and a dictionary entry.

    Surrogate keys are consecutive from 1. The table is committed only if keys and ids are unique and non-null.
    """
    return build_dimension(
        *read_mart_inputs(spark, data_dir), Warehouse(spark, output_dir)
    )


@job
def build_fact_similarities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the mart from scratch, with one fact per similarity row whose molecules are both in the dimension.

    Returns the facts as read back, with molecule ids alongside the keys. Duplicate rows and self-pairs are retained.
    """
    mart = build_mart(*read_mart_inputs(spark, data_dir), Warehouse(spark, output_dir))
    return mart.facts_with().select(
        "similarity_key", *_MOLECULE_FOREIGN_KEYS, *_FACT_VALUES
    )


@job
def refresh_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace the facts of rescored sources with their latest top-k lists, preserving molecule keys.

    If the warehouse has no mart yet, one is built first. Returns all facts, with ``is_new`` flagging those
    from the new lists.
    """
    similarities, properties, dictionary = read_mart_inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)

    def read_or_build_mart() -> Mart:
        if warehouse.table(FACTS).exists():
            return read_mart(warehouse)
        return build_mart(similarities, properties, dictionary, warehouse)

    def stage_latest_lists() -> DataFrame:
        return stage(
            as_similarities(get_latest_top_k(read_table(spark, data_dir, "score_rows")))
        )

    existing_mart, lists = run_concurrently(
        spark, read_or_build_mart, stage_latest_lists
    )
    mart, previous_max_key = merge_lists(
        existing_mart, lists, properties, dictionary, warehouse
    )
    return mart.facts_with().select(
        *_MOLECULE_FOREIGN_KEYS,
        *_FACT_VALUES,
        (F.col("similarity_key") > previous_max_key).alias("is_new")
    )


@job
def view_mean_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the view ``mol_similarity_averages``: how close a source's list is on average.

    Returns its rows. Every listed row counts, but null and non-finite scores are skipped.
    """
    return register_view(
        compute_mean_similarities(read_table(spark, data_dir, "molecule_similarities")),
        MEAN_SIMILARITY_VIEW,
    )


@job
def view_alogp_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the view ``molecule_lipophilicity_comparisons``: how far a list strays in ``alogp``.

    Returns its rows. Only pairs whose two molecules have properties count.
    """
    similarities, properties = read_tables(
        spark, data_dir, "molecule_similarities", "compound_properties"
    )
    return register_view(
        compute_lipophilicity_differences(similarities, properties), LIPOPHILICITY_VIEW
    )
