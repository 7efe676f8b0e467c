"""Data quality checks for a load: row counts, key violations and reconciliation between pipeline stages."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molkin.functions.bits import is_bit_string
from molkin.operators.constraints import (
    union_violations,
    find_conflicting_values,
    find_foreign_key_violations,
    find_key_violations,
)
from molkin.operators.skew import join_source_and_target, salted_join
from molkin.operators.staging import stage
from molkin.plans.dictionary import get_registry_states
from molkin.plans.mart import read_mart_inputs
from molkin.registry import job
from molkin.sources.tables import read_table, read_tables

# Maps each staging table to its id column.
STAGING_IDS = {
    "id_lookup": "entity_id",
    "molecule_raw": "molecule_id",
    "molecule_dictionary": "molecule_id",
    "compound_structures": "molecule_id",
    "compound_properties": "molecule_id",
}

# (table, column) pairs that reference molecule_dictionary.molecule_id.
FOREIGN_KEYS = (
    ("compound_structures", "molecule_id"),
    ("compound_properties", "molecule_id"),
    ("molecule_similarities", "source_id"),
    ("molecule_similarities", "target_id"),
)

_INCHI_KEY_PATTERN = r"\A[A-Z]{14}-[A-Z]{10}-[A-Z]\z"
_SKELETON_LENGTH = 14


def count_rows_and_ids(df: DataFrame, table: str, id_column: str) -> DataFrame:
    return df.agg(
        F.lit(table).alias("table_name"),
        F.count("*").alias("n_rows"),
        F.count_distinct(id_column).alias("n_ids"),
        F.count_if(F.col(id_column).isNull()).alias("n_null_ids"),
    )


def build_membership_flags(id_sets: Mapping[str, DataFrame]) -> DataFrame:
    """Return each non-null ``molecule_id`` with a membership flag named after each set. Uses one shuffle, no joins."""
    bitmasks = {name: 1 << i for i, name in enumerate(id_sets)}
    tagged_dfs = (
        ids.select("molecule_id", F.lit(bitmasks[name]).alias("mark"))
        for name, ids in id_sets.items()
    )
    flags = (
        (F.bit_or("mark").bitwiseAND(mask) > 0).alias(name)
        for name, mask in bitmasks.items()
    )
    return (
        reduce(DataFrame.union, tagged_dfs)
        .filter("molecule_id is not null")
        .groupBy("molecule_id")
        .agg(*flags)
    )


def summarise_referenced_molecules(
    similarities: DataFrame, id_lookup: DataFrame
) -> DataFrame:
    """Return each referenced id's registry state and distinct target and source counts, excluding self-matches."""
    counts = (
        similarities.select("source_id", "target_id")
        .distinct()
        .selectExpr(
            "source_id != target_id as is_link",
            "posexplode(array(source_id, target_id)) as (side, id)",
        )
        .filter("id is not null")
        .groupBy(F.col("id").alias("molecule_id"))
        .agg(
            F.expr("count_if(is_link and side = 0) n_targets"),
            F.expr("count_if(is_link and side = 1) n_sources"),
        )
    )
    state = (
        F.when(F.col("is_retired"), "retired")
        .when(~F.col("is_retired"), "active")
        .otherwise("unknown")
    )
    joined = counts.join(get_registry_states(id_lookup), "molecule_id", "left")
    return joined.select(*counts.columns, state.alias("registry_state"))


def find_unmatched_pairs(
    similarities: DataFrame, properties: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Return the distinct similarity pairs that produce no fact row, with the match status of each side."""
    membership = build_membership_flags(
        {"has_properties": properties, "in_dictionary": dictionary}
    ).filter("has_properties")
    state_columns = {
        f"{side}_state": F.when(F.col(f"{side}_id").isNull(), "no_id")
        .when(F.col(f"{side}_has_properties").isNull(), "no_properties")
        .when(~F.col(f"{side}_in_dictionary"), "no_dictionary")
        .otherwise("ok")
        for side in ("source", "target")
    }
    return (
        join_source_and_target(similarities, membership, "left")
        .withColumns(state_columns)
        .filter("source_state != 'ok' or target_state != 'ok'")
        .groupBy("source_id", "target_id", *state_columns)
        .agg(F.count("*").alias("n_rows"))
    )


def audit_chunks(fingerprints: DataFrame, structures: DataFrame) -> DataFrame:
    """Count the rows and the malformed, empty, superseded and orphaned molecules in each chunk."""
    fingerprint = F.col("fingerprint")
    chunk_molecules = stage(
        fingerprints.groupBy("chunk_no", "molecule_id").agg(
            F.count("*").alias("n_rows"),
            F.bool_or(is_bit_string(fingerprint)).alias("is_valid"),
            F.bool_or(fingerprint.contains("1")).alias("has_bits"),
        )
    )
    molecules = (
        chunk_molecules.groupBy("molecule_id")
        .agg(
            F.max(F.when(F.col("is_valid"), F.col("chunk_no"))).alias(
                "last_valid_chunk"
            )
        )
        .join(
            structures.select("molecule_id", F.lit(True).alias("has_structure")),
            "molecule_id",
            "left",
        )
    )
    return (
        salted_join(chunk_molecules, molecules, "molecule_id")
        .groupBy("chunk_no")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_molecules"),
            F.expr("count_if(not is_valid) as n_malformed"),
            F.expr("count_if(is_valid and not has_bits) as n_empty"),
            F.expr("count_if(last_valid_chunk > chunk_no) as n_superseded"),
            F.expr("count_if(has_structure is null) as n_orphans"),
        )
    )


def find_shared_skeletons(structures: DataFrame) -> DataFrame:
    """Find molecules that share the first InChIKey block, i.e. are identical apart from stereochemistry."""
    keyed = structures.filter(
        F.col("standard_inchi_key").rlike(_INCHI_KEY_PATTERN)
    ).select(
        "molecule_id",
        "standard_inchi_key",
        F.substring("standard_inchi_key", 1, _SKELETON_LENGTH).alias("skeleton"),
    )
    skeletons = (
        keyed.groupBy("skeleton")
        .agg(
            F.min("molecule_id").alias("representative_id"),
            F.count("*").alias("n_same_skeleton"),
        )
        .filter("n_same_skeleton > 1")
    )
    duplicate_keys = (
        keyed.groupBy("standard_inchi_key")
        .agg(F.count("*").alias("n_same_key"))
        .filter("n_same_key > 1")
    )
    return (
        salted_join(
            salted_join(keyed, skeletons, "skeleton"),
            duplicate_keys,
            "standard_inchi_key",
            "left",
            sample_from=keyed,
        )
        .select(
            "molecule_id",
            "skeleton",
            "representative_id",
            "n_same_skeleton",
            "n_same_key",
        )
        .fillna({"n_same_key": 1})
    )


@job
def staging_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, distinct ids and null ids in each staging table as a quick check of a load.

    An empty table produces a row of zeros.
    """
    counts = (
        count_rows_and_ids(read_table(spark, data_dir, table), table, column)
        for table, column in STAGING_IDS.items()
    )
    return reduce(DataFrame.union, counts)


@job
def referenced_molecules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the ids in the similarity table to detect results that reference retired molecules.

    Returns each id's distinct target and source counts and its registry state: ``active``,
    ``retired`` or ``unknown``.
    """
    return summarise_referenced_molecules(
        *read_tables(spark, data_dir, "molecule_similarities", "id_lookup")
    )


@job
def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report integrity constraint violations: null, duplicate, conflicting and orphaned ids.

    Returns one row per table, column, rule and id. The result is empty if there are no violations.
    """
    dictionary, id_lookup = read_tables(
        spark, data_dir, "molecule_dictionary", "id_lookup"
    )
    return union_violations(
        find_key_violations(dictionary, "molecule_dictionary", "molecule_id"),
        find_key_violations(id_lookup, "id_lookup", "entity_id"),
        find_conflicting_values(
            dictionary,
            "molecule_dictionary",
            "molecule_id",
            "molecule_type",
            "one_type",
        ),
        *(
            find_foreign_key_violations(
                read_table(spark, data_dir, table),
                table,
                column,
                dictionary,
                "molecule_id",
            )
            for table, column in FOREIGN_KEYS
        ),
    )


@job
def dropped_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the similarity table with the fact table by listing the dropped pairs.

    Each side is ``ok``, ``no_id``, ``no_properties`` or ``no_dictionary``. The sum of ``n_rows`` plus the
    fact row count equals the similarity table's row count.
    """
    return find_unmatched_pairs(*read_mart_inputs(spark, data_dir))


@job
def fingerprint_chunk_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quality metrics per fingerprint chunk to help decide which chunks to recompute or retire.

    All counts except ``n_rows`` are of distinct molecules, and the categories may overlap.
    """
    return audit_chunks(
        *read_tables(spark, data_dir, "fingerprints", "compound_structures")
    )


@job
def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the molecules present in some, but not all, of the five pipeline tables.

    One flag per table shows where the molecule is missing.
    """
    registry = read_table(spark, data_dir, "id_lookup").withColumnRenamed(
        "entity_id", "molecule_id"
    )
    id_sets = {
        "in_registry": registry.filter("entity_type = 'COMPOUND'"),
        "in_dictionary": read_table(spark, data_dir, "molecule_dictionary"),
        "has_smiles": read_table(spark, data_dir, "compound_structures").filter(
            "canonical_smiles != ''"
        ),
        "has_properties": read_table(spark, data_dir, "compound_properties"),
        "has_fingerprint": read_table(spark, data_dir, "fingerprints").filter(
            is_bit_string(F.col("fingerprint"))
        ),
    }
    return build_membership_flags(id_sets).filter(~F.least(*id_sets))


@job
def duplicate_structures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group molecules by the first InChIKey block to find near-duplicates, a common cause of score ties.

    Returns each member of a group of two or more, with the group's minimum id and the group sizes with
    and without stereochemistry.
    """
    return find_shared_skeletons(read_table(spark, data_dir, "compound_structures"))
