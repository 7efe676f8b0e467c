"""The molecule dictionary and the id registry: names, types, parents and states."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from molkin.functions.evaluation import evaluate_once
from molkin.functions.json_text import (
    parse_array_objects,
    restore_literals,
    get_string_member,
)
from molkin.operators.latest import latest, upsert
from molkin.operators.skew import salted_join
from molkin.operators.staging import stage
from molkin.registry import job
from molkin.sources.tables import read_table, read_table_or_empty
from molkin.sources.warehouse import Warehouse

DICTIONARY = "molecule_dictionary"

_COPIED_COLUMNS = ("pref_name", "molecule_type", "max_phase")


def deduplicate_dictionary(dictionary: DataFrame, *columns: str) -> DataFrame:
    """Return one row per non-null id, taking the minimum non-null value of each given column."""
    with_id = dictionary.filter("molecule_id is not null")
    return with_id.groupBy("molecule_id").agg(
        *(F.min(name).alias(name) for name in columns)
    )


def get_registry_states(id_lookup: DataFrame) -> DataFrame:
    """Return, per ``molecule_id``, whether any row has status ACTIVE and whether any row has another status."""
    return id_lookup.groupBy(F.col("entity_id").alias("molecule_id")).agg(
        (F.count_if(F.col("status") == "ACTIVE") > 0).alias("is_called_active"),
        (F.count_if(F.col("status") != "ACTIVE") > 0).alias("is_retired"),
    )


def merge_dictionary(dictionary: DataFrame, raw: DataFrame) -> DataFrame:
    """Upsert the latest raw row for each id into the deduplicated dictionary, replacing the whole row."""
    parent_id = get_string_member(F.col("molecule_hierarchy"), "parent_id")
    incoming = raw.filter("molecule_id is not null").withColumn("parent_id", parent_id)
    return upsert(
        deduplicate_dictionary(dictionary, *_COPIED_COLUMNS, "parent_id"),
        incoming,
        ["molecule_id"],
        "load_seq",
    )


def build_synonym_index(raw: DataFrame) -> DataFrame:
    """Return the distinct synonyms in each molecule's latest row, with the number of molecules that share each."""

    def get_field(key: str) -> Column:
        return restore_literals(get_string_member(F.col("entry"), key))

    synonym_lists = raw.filter("molecule_id is not null").select(
        "molecule_id", "load_seq", "molecule_synonyms"
    )
    synonyms = stage(
        latest(synonym_lists, ["molecule_id"], "load_seq")
        .select(
            "molecule_id",
            F.explode(parse_array_objects(F.col("molecule_synonyms"))).alias("entry"),
        )
        .withColumn("synonym", evaluate_once(F.trim(get_field("molecule_synonym"))))
        .filter("synonym != ''")
        .groupBy("molecule_id", "synonym")
        .agg(F.min(get_field("syn_type")).alias("syn_type"))
    )
    molecule_counts = synonyms.groupBy("synonym").agg(F.count("*").alias("n_molecules"))
    return salted_join(synonyms, molecule_counts, "synonym").select(
        "molecule_id", "synonym", "syn_type", "n_molecules"
    )


@job
def clean_molecule_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the dictionary with exactly one row per id, upserting the latest raw rows.

    Returns the new dictionary. Until it is committed, readers see the old one.
    """
    table = Warehouse(spark, output_dir).table(DICTIONARY)
    existing = table.read_or(read_table_or_empty(spark, data_dir, DICTIONARY))
    return table.replace(
        merge_dictionary(existing, read_table(spark, data_dir, "molecule_raw"))
    ).rows


@job
def flatten_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the synonyms into a searchable index with one row per molecule and synonym.

    Only a molecule's latest raw row is used. An ``n_molecules`` above 1 means that the synonym is
    ambiguous.
    """
    return build_synonym_index(read_table(spark, data_dir, "molecule_raw"))
