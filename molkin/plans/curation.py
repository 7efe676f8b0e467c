"""Data curation for the mart: purge retired molecules and audit manually edited similarity lists."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molkin.files import Written
from molkin.frames import quoted
from molkin.operators.skew import broadcast_or_salted_join
from molkin.operators.staging import stage, stage_measured
from molkin.plans.dictionary import get_registry_states
from molkin.registry import job
from molkin.schemas import TIE_FLAG
from molkin.session import run_concurrently
from molkin.sources.tables import read_table, reflect_table
from molkin.sources.warehouse import Warehouse

# The molecule id columns of each table. The first is reported as the row's owner_id.
MOLECULE_COLUMNS = {
    "molecule_dictionary": ("molecule_id",),
    "compound_structures": ("molecule_id",),
    "compound_properties": ("molecule_id",),
    "fingerprints": ("molecule_id",),
    "score_rows": ("source_id", "target_id"),
    "molecule_similarities": ("source_id", "target_id"),
}

_SCORE_TOLERANCE = 1e-9


def purge_table(
    name: str, rows: DataFrame, retired: Written, warehouse: Warehouse
) -> DataFrame:
    """Write the rows that reference no ``retired`` molecule, and return removed and kept counts per affected owner."""

    def alias_retired_ids(column: str) -> Written:
        return retired._replace(
            rows=retired.rows.selectExpr(
                f"molecule_id as {column}", "true as owner_retired"
            )
        )

    id_columns = MOLECULE_COLUMNS[name]
    remaining = reduce(
        lambda df, key: broadcast_or_salted_join(
            df, alias_retired_ids(key), key, "left_anti"
        ),
        id_columns,
        rows,
    )
    written = (
        warehouse.table(name).replace(remaining.select(*map(quoted, rows.columns))).rows
    )

    combined = (
        rows.selectExpr(id_columns[0], "false")
        .union(written.selectExpr(id_columns[0], "true"))
        .toDF("owner_id", "is_kept")
    )
    n_kept = F.count_if("is_kept")
    n_before = F.count_if(~F.col("is_kept"))
    counts = combined.groupBy("owner_id").agg(
        (n_before - n_kept).alias("n_removed"), n_kept.alias("n_kept")
    )
    return broadcast_or_salted_join(
        counts.filter("n_removed > 0"),
        alias_retired_ids("owner_id"),
        "owner_id",
        "left",
    ).selectExpr(
        f"'{name}' as table_name",
        "owner_id",
        "owner_retired is not null as owner_retired",
        "n_removed",
        "n_kept",
    )


def audit_lists(similarities: DataFrame) -> DataFrame:
    """Count each source's rows, targets, errors within its list and inconsistencies with other lists."""
    is_valid = F.expr("target_id is not null and tanimoto_similarity between 0 and 1")
    # Group a source's invalid rows into a single entry with a null target_id.
    entries = stage(
        similarities.filter("source_id is not null")
        .groupBy("source_id", F.when(is_valid, F.col("target_id")).alias("target_id"))
        .agg(
            F.count("*").alias("n_rows"),
            F.max(F.when(is_valid, F.col("tanimoto_similarity"))).alias("score"),
            F.bool_or(TIE_FLAG).alias("is_flagged"),
        )
    )
    min_scores = stage_measured(
        entries.groupBy("source_id").agg(F.min("score").alias("lowest"))
    )
    valid_pairs = entries.filter("target_id is not null").select(
        "target_id", "source_id", "score"
    )
    bidirectional = entries.join(
        valid_pairs.toDF("source_id", "target_id", "their_score"),
        ["source_id", "target_id"],
        "full",
    )
    count_exprs = {
        "n_rows": "sum(n_rows)",
        "n_invalid": "sum(if(target_id is null, n_rows, 0))",
        "n_targets": "count(score)",
        "n_wrong_flags": "count_if(is_flagged and score > lowest)",
        "n_asymmetric": f"count_if(abs(score - their_score) > {_SCORE_TOLERANCE})",
        "n_missed": f"count_if(score is null and their_score - lowest > {_SCORE_TOLERANCE})",
    }
    per_source = broadcast_or_salted_join(
        bidirectional, min_scores, "source_id"
    ).groupBy("source_id")
    return per_source.agg(
        *(F.expr(expr).alias(name) for name, expr in count_exprs.items())
    )


@job
def purge_retired_molecules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dictionary, structures, properties, fingerprints, scores and lists without retired molecules.

    A molecule is retired if the registry gives it any status other than ACTIVE. The six tables are committed
    atomically. Returns the removed and kept row counts per table and affected molecule or list.
    """
    states = get_registry_states(
        read_table(spark, data_dir, "id_lookup").filter("status != 'ACTIVE'")
    )
    retired = stage_measured(states.filter("is_retired").select("molecule_id"))
    tables = {name: reflect_table(spark, data_dir, name) for name in MOLECULE_COLUMNS}
    with Warehouse(spark, output_dir).all_or_nothing() as transaction:
        purge_counts = run_concurrently(
            spark,
            *(
                partial(purge_table, *table, retired, transaction)
                for table in tables.items()
            ),
        )
    return reduce(DataFrame.union, purge_counts)


@job
def audit_similarity_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the top lists for invalid or inconsistent entries before they are loaded into the mart.

    Per source, ``n_invalid`` counts rows that lack a target or a score in [0, 1], and ``n_wrong_flags`` counts
    tie flags above the list's minimum score. Similarity is symmetric, so lists are also cross-checked:
    ``n_asymmetric`` counts targets whose own list has a different score for the pair, and ``n_missed`` counts
    molecules missing from this list although their own list scores the pair above this list's minimum.
    """
    return audit_lists(read_table(spark, data_dir, "molecule_similarities"))
