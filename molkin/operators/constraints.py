"""Validate key constraints with queries, since Parquet does not enforce them.

Each check returns its violations as ``table_name, column_name, rule, id, n_rows``. All checks
pre-aggregate by value before shuffling or joining, so a hot key costs only one row per task.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_REPORTED_VIOLATIONS = 5


class ConstraintViolation(ValueError):
    """Raised when a table violates a key constraint."""


def find_key_violations(df: DataFrame, table: str, column: str) -> DataFrame:
    """Return null keys (rule ``not_null``) and duplicate keys (rule ``unique``)."""
    is_null = F.col("id").isNull()
    violations_df = _count_by_value(df, column).filter(is_null | (F.col("n_rows") > 1))
    return _format_violations(
        violations_df, table, column, F.when(is_null, "not_null").otherwise("unique")
    )


def find_foreign_key_violations(
    df: DataFrame, table: str, column: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return non-null foreign key values that have no match in ``parent_df``."""
    parent_keys_df = parent_df.select(F.col(parent_key).alias("id")).distinct()
    orphans_df = (
        _count_by_value(df, column)
        .filter("id is not null")
        .join(parent_keys_df, "id", "left_anti")
    )
    return _format_violations(orphans_df, table, column, F.lit("foreign_key"))


def find_conflicting_values(
    df: DataFrame, table: str, column: str, attribute: str, rule: str
) -> DataFrame:
    """Return non-null keys with more than one distinct ``attribute`` value, counting null as a value."""
    variants_df = (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("id"), attribute)
        .count()
    )
    key_counts_df = variants_df.groupBy("id").agg(
        F.sum("count").alias("n_rows"), F.count("*").alias("n_variants")
    )
    return _format_violations(
        key_counts_df.filter("n_variants > 1"), table, column, F.lit(rule)
    )


def union_violations(*checks: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, checks)


def enforce_constraints(*checks: DataFrame) -> None:
    """Raise `ConstraintViolation` if any check fails, reporting the violations that affect the most rows."""
    top_violations = (
        union_violations(*checks)
        .orderBy(F.desc("n_rows"))
        .limit(_MAX_REPORTED_VIOLATIONS)
        .collect()
    )
    if top_violations:
        raise ConstraintViolation(
            "; ".join(
                f"{v.table_name}.{v.column_name} breaks {v.rule}: {v.id!r} in {v.n_rows} rows"
                for v in top_violations
            )
        )


def _count_by_value(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(F.col(column).alias("id")).agg(F.count("*").alias("n_rows"))


def _format_violations(
    violations_df: DataFrame, table: str, column: str, rule: Column
) -> DataFrame:
    return violations_df.select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        rule.alias("rule"),
        F.col("id").cast("string"),
        "n_rows",
    )
