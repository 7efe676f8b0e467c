"""Stream raw molecule rows, keeping the valid row with the highest ``load_seq`` per id regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import VariantType

from molkin.functions.evaluation import evaluate_once
from molkin.functions.json_text import (
    has_members,
    parse_object_fields,
    get_string_value,
)
from molkin.operators.latest import latest
from molkin.operators.staging import stage
from molkin.plans.extraction import (
    PROPERTIES,
    explode_parse_errors,
    parse_raw,
    select_valid_rows,
)
from molkin.plans.fingerprinting import (
    unpack_fingerprints,
    compute_structure_fingerprints,
    with_smiles_fingerprint,
)
from molkin.registry import job
from molkin.session import run_concurrently
from molkin.sources.tables import read_table_or_empty, stream_table
from molkin.sources.warehouse import KeyedTable, Warehouse
from molkin.streaming.runner import run_available_now, foreach_batch

_PROPERTIES_TABLE = "live_properties"
_FINGERPRINTS_TABLE = "live_fingerprints"


def build_properties_writer(
    raw: DataFrame, initial_properties: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Seed the table with ``initial_properties`` and build a writer that upserts typed rows and quarantines parse errors."""
    _seed_table(initial_properties, _get_keyed_table(warehouse, _PROPERTIES_TABLE))

    def upsert_batch(batch: DataFrame, _: int, batch_warehouse: Warehouse) -> None:
        parsed = stage(parse_raw(batch, [PROPERTIES]))
        latest_rows = latest(
            select_valid_rows(parsed, PROPERTIES), ["molecule_id"], "load_seq"
        )
        run_concurrently(
            batch_warehouse.spark,
            lambda: _get_keyed_table(batch_warehouse, _PROPERTIES_TABLE).upsert(
                latest_rows
            ),
            lambda: batch_warehouse.quarantine(_PROPERTIES_TABLE).append(
                explode_parse_errors(parsed)
            ),
        )

    return foreach_batch(
        raw.select("load_seq", "molecule_id", "molecule_properties"),
        warehouse,
        _PROPERTIES_TABLE,
        upsert_batch,
    )


def read_live_properties(warehouse: Warehouse) -> DataFrame:
    return _get_keyed_table(warehouse, _PROPERTIES_TABLE).read().drop("load_seq")


def build_fingerprints_writer(
    raw: DataFrame, structures: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Seed the fingerprint table from ``structures`` and build a writer that upserts new fingerprints.

    A molecule whose new SMILES is missing or invalid gets a tombstone row with a null fingerprint,
    so that an older, late-arriving row cannot restore it.
    """
    _seed_table(
        compute_structure_fingerprints(structures),
        _get_keyed_table(warehouse, _FINGERPRINTS_TABLE),
    )

    def upsert_batch(batch: DataFrame, _: int, batch_warehouse: Warehouse) -> None:
        structures_json = F.col("molecule_structures")
        valid_rows = (
            batch.filter(
                F.col("molecule_id").isNotNull() & has_members(structures_json)
            )
            .withColumn(
                "members",
                evaluate_once(
                    parse_object_fields(
                        structures_json, ["canonical_smiles"], VariantType()
                    )
                ),
            )
            .filter("members is not null")
            .select(
                "molecule_id",
                "load_seq",
                get_string_value(F.col("members.canonical_smiles")).alias("smiles"),
            )
        )
        latest_rows = latest(valid_rows, ["molecule_id"], "load_seq")
        _get_keyed_table(batch_warehouse, _FINGERPRINTS_TABLE).upsert(
            with_smiles_fingerprint(latest_rows).drop("smiles")
        )

    return foreach_batch(
        raw.select("load_seq", "molecule_id", "molecule_structures"),
        warehouse,
        _FINGERPRINTS_TABLE,
        upsert_batch,
    )


def read_live_fingerprints(warehouse: Warehouse) -> DataFrame:
    """Return ``molecule_id, words, load_seq``, where ``load_seq`` is null for seed rows that were never updated."""
    return (
        _get_keyed_table(warehouse, _FINGERPRINTS_TABLE)
        .read()
        .filter("words is not null")
    )


def _get_keyed_table(warehouse: Warehouse, name: str) -> KeyedTable:
    return warehouse.keyed_table(name, ["molecule_id"], "load_seq")


def _seed_table(df: DataFrame, table: KeyedTable) -> None:
    if not table.exists():
        table.replace(df.withColumn("load_seq", F.lit(None).cast("bigint")))


@job
def stream_upsert_properties(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert newly loaded raw rows into a live copy of the property table.

    Returns that table, which matches the batch extraction result regardless of arrival order.
    """
    raw = stream_table(spark, data_dir, "molecule_raw")
    warehouse = Warehouse(spark, output_dir)
    run_available_now(
        build_properties_writer(
            raw, read_table_or_empty(spark, data_dir, "compound_properties"), warehouse
        )
    )
    return read_live_properties(warehouse)


@job
def stream_fingerprint_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute fingerprints for changed structures only, and drop molecules whose SMILES became invalid.

    Returns the fingerprints as bit strings, each with the ``load_seq`` of its source raw row, if
    there is one.
    """
    raw = stream_table(spark, data_dir, "molecule_raw")
    warehouse = Warehouse(spark, output_dir)
    run_available_now(
        build_fingerprints_writer(
            raw, read_table_or_empty(spark, data_dir, "compound_structures"), warehouse
        )
    )
    return unpack_fingerprints(read_live_fingerprints(warehouse), "load_seq")
