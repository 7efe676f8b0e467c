"""Extract structures and typed properties from the JSON columns of raw molecule rows, and upsert them.

A raw row is valid for a target table if it has an id and its JSON column holds a well-formed object
with at least one key. Valid rows are deduplicated by id, keeping the highest ``load_seq``.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from molkin.frames import require_columns
from molkin.functions.evaluation import evaluate_once
from molkin.functions.json_text import (
    has_members,
    is_null_or_empty,
    is_well_formed,
    parse_object_fields,
)
from molkin.functions.numbers import try_cast_text
from molkin.operators.latest import latest, upsert
from molkin.operators.staging import stage_measured
from molkin.registry import job
from molkin.schemas import (
    NUMERIC_PROPERTIES,
    PROPERTY_COLUMNS,
    STRUCTURE_COLUMNS,
    Columns,
)
from molkin.session import run_concurrently
from molkin.sources.tables import (
    read_table,
    read_table_or_empty,
    read_tables,
    reflect_table,
)
from molkin.sources.warehouse import Warehouse


class TargetTable(NamedTuple):
    """A typed target table and its source JSON column."""

    table: str
    json_column: str
    columns: Columns


STRUCTURES = TargetTable(
    "compound_structures", "molecule_structures", STRUCTURE_COLUMNS
)
PROPERTIES = TargetTable("compound_properties", "molecule_properties", PROPERTY_COLUMNS)
TARGETS = (STRUCTURES, PROPERTIES)


class ExtractionResult(NamedTuple):
    """The output of `parse_raw`, and each target table after the upsert."""

    parsed: DataFrame
    tables: dict[str, DataFrame]


def parse_raw(raw: DataFrame, targets: Sequence[TargetTable]) -> DataFrame:
    """Parse each raw row once.

    The result has ``load_seq``, ``molecule_id``, a ``faults`` array of parse errors, and one struct of
    typed values per target table. Each struct is named after its table and is null if the row is invalid for it.
    """
    require_columns(
        raw,
        ["load_seq", "molecule_id", *(target.json_column for target in targets)],
        "molecule_raw",
    )
    has_id = F.col("molecule_id").isNotNull()
    errors = [
        F.when(
            ~has_id, _error_struct("molecule_id", F.lit("no_id"), F.col("molecule_id"))
        )
    ]
    for target in targets:
        text, fields, typed = (
            F.col(target.json_column),
            F.col(f"_{target.table}_text"),
            F.col(f"_{target.table}"),
        )
        values = F.struct(
            *(
                try_cast_text(fields[name], dtype).alias(name)
                for name, dtype in target.columns.items()
            )
        )
        raw = (
            raw.withColumn(
                f"_{target.table}_text",
                evaluate_once(parse_object_fields(text, target.columns)),
            )
            .withColumn(f"_{target.table}", evaluate_once(values))
            .withColumn(
                target.table,
                F.when(has_id & fields.isNotNull() & has_members(text), typed),
            )
        )
        reason = F.when(is_well_formed(text), "not_object").otherwise("broken_json")
        errors.append(
            F.when(
                fields.isNull() & ~is_null_or_empty(text),
                _error_struct(target.json_column, reason, text),
            )
        )
        errors.extend(
            F.when(
                fields[name].isNotNull() & typed[name].isNull(),
                _error_struct(name, F.lit("bad_number"), fields[name]),
            )
            for name, dtype in target.columns.items()
            if dtype != "string"
        )
    table_names = (target.table for target in targets)
    return raw.select(
        "load_seq",
        "molecule_id",
        *table_names,
        F.array_compact(F.array(*errors)).alias("faults"),
    )


def select_valid_rows(parsed: DataFrame, target: TargetTable) -> DataFrame:
    """Select the target's columns and ``load_seq`` for every valid row, including superseded ones."""
    return parsed.filter(F.col(target.table).isNotNull()).select(
        "molecule_id", f"{target.table}.*", "load_seq"
    )


def explode_parse_errors(parsed: DataFrame) -> DataFrame:
    """Return one row per parse error: ``load_seq, molecule_id, field, reason`` and the offending ``text``."""
    return parsed.select("load_seq", "molecule_id", F.inline("faults"))


def extract(
    raw: DataFrame, existing: Mapping[str, DataFrame], warehouse: Warehouse
) -> ExtractionResult:
    """Upsert raw rows into the ``existing`` target tables, write them and quarantine all parse errors."""
    targets = [target for target in TARGETS if target.table in existing]
    parsed = stage_measured(
        parse_raw(raw, targets),
        n_bad_numbers=F.expr(
            "coalesce(sum(size(faults) - size(array_remove(faults.reason, 'bad_number'))), 0)"
        ),
        **{f"n_usable_for_{target.table}": F.count(target.table) for target in targets},
    )

    def upsert_target(target: TargetTable) -> DataFrame:
        incoming = select_valid_rows(parsed.rows, target)
        n_incoming = parsed.measures[f"n_usable_for_{target.table}"]
        upserted = upsert(
            existing[target.table], incoming, ["molecule_id"], "load_seq", n_incoming
        )
        return warehouse.table(target.table).replace(upserted).rows

    quarantine = warehouse.quarantine(
        targets[0].json_column if len(targets) == 1 else "molecule_raw"
    )
    errors, *tables = run_concurrently(
        warehouse.spark,
        lambda: quarantine.replace(explode_parse_errors(parsed.rows)),
        *(partial(upsert_target, t) for t in targets),
    )
    warehouse.report(
        "extract", n_rows=parsed.n_rows, n_faults=errors.n_rows, **parsed.measures
    )
    return ExtractionResult(
        parsed.rows, {target.table: df for target, df in zip(targets, tables)}
    )


def classify_upsert_actions(
    parsed: DataFrame, existing: DataFrame, target: TargetTable
) -> DataFrame:
    """Label each molecule ``inserted``, ``updated`` or ``kept``, with its version count and latest ``load_seq``."""
    versions = select_valid_rows(parsed, target).select("molecule_id", "load_seq")
    n_versions = F.count("load_seq")
    action = (
        F.when(n_versions == 0, "kept")
        .when(F.count("*") > n_versions, "updated")
        .otherwise("inserted")
    )
    return (
        versions.unionByName(existing.select("molecule_id"), allowMissingColumns=True)
        .groupBy(F.lit(target.table).alias("target_table"), "molecule_id")
        .agg(
            action.alias("action"),
            n_versions.alias("n_versions"),
            F.max("load_seq").alias("load_seq"),
        )
    )


def find_pending_property_changes(raw: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the existing numeric properties that upserting ``raw`` would change, with old and new values."""
    values = F.array(*NUMERIC_PROPERTIES).cast("array<double>")
    latest_rows = latest(
        select_valid_rows(parse_raw(raw, [PROPERTIES]), PROPERTIES),
        ["molecule_id"],
        "load_seq",
    )
    return (
        existing.select("molecule_id", values.alias("old_value"))
        .join(
            latest_rows.select("molecule_id", values.alias("new_value")), "molecule_id"
        )
        .withColumn("property", F.lit(list(NUMERIC_PROPERTIES)))
        .select(
            "molecule_id", F.inline(F.arrays_zip("property", "old_value", "new_value"))
        )
        .filter("not old_value <=> new_value")
    )


def _error_struct(field: str, reason: Column, text: Column) -> Column:
    return F.struct(
        F.lit(field).alias("field"), reason.alias("reason"), text.alias("text")
    )


def _read_existing_targets(
    warehouse: Warehouse, data_dir: str, *targets: TargetTable
) -> dict[str, DataFrame]:
    """Read each target from the warehouse, falling back to ``data_dir`` and then to an empty table."""
    return {
        table: warehouse.table(table).read_or(
            read_table_or_empty(warehouse.spark, data_dir, table)
        )
        for table in (target.table for target in targets)
    }


def _extract_one(
    spark: SparkSession, data_dir: str, output_dir: str | None, target: TargetTable
) -> DataFrame:
    warehouse = Warehouse(spark, output_dir)
    raw = reflect_table(spark, data_dir, "molecule_raw")
    return extract(
        raw, _read_existing_targets(warehouse, data_dir, target), warehouse
    ).tables[target.table]


@job
def extract_structures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert structures parsed from the raw JSON into the structure table.

    Returns the whole table. A molecule's latest valid row overwrites all four fields, even with nulls.
    """
    return _extract_one(spark, data_dir, output_dir, STRUCTURES)


@job
def extract_properties(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert properties parsed from the raw JSON into the typed property table.

    Returns the whole table. A value that cannot be cast to its column's numeric type becomes null and
    is quarantined.
    """
    return _extract_one(spark, data_dir, output_dir, PROPERTIES)


@job
def extract_and_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert structures and properties together, parsing every raw row only once.

    Returns, per table and molecule, whether it was inserted, updated or kept, the number of valid raw
    rows, and the ``load_seq`` of the latest one.
    """
    warehouse = Warehouse(spark, output_dir)
    existing = _read_existing_targets(warehouse, data_dir, *TARGETS)
    parsed = extract(
        reflect_table(spark, data_dir, "molecule_raw"), existing, warehouse
    ).parsed
    return reduce(
        DataFrame.unionByName,
        (
            classify_upsert_actions(parsed, existing[target.table], target)
            for target in TARGETS
        ),
    )


@job
def extract_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the raw rows without loading them, and quarantine each error with its source text.

    The reasons are ``no_id``, ``broken_json``, ``not_object`` and ``bad_number``. Rows superseded by a
    later load are validated too.
    """
    errors = explode_parse_errors(
        parse_raw(read_table(spark, data_dir, "molecule_raw"), TARGETS)
    )
    return (
        Warehouse(spark, output_dir)
        .quarantine("molecule_raw")
        .replace(errors)
        .rows.drop("text")
    )


@job
def property_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the property upsert to catch a bad load before it overwrites good values.

    Returns one row per existing molecule and numeric property whose value would change. A null
    ``new_value`` means the value would be cleared.
    """
    return find_pending_property_changes(
        *read_tables(spark, data_dir, "molecule_raw", "compound_properties")
    )
