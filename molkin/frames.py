"""Helpers for creating DataFrames and for selecting, casting and validating columns."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from molkin.schemas import Columns, to_ddl


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation. Unlike a list, Arrow data needs no task and has a known size."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    return create_local_df(spark, [], to_ddl(columns))


def quoted(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def compute_rows_digest(df: DataFrame, *columns: str) -> str:
    """Compute a checksum of the given columns that is independent of row order."""
    return df.agg(
        F.hex(F.xxhash64(F.bit_xor(F.xxhash64(*columns)), F.count("*")))
    ).first()[0]


def conform_to_schema(df: DataFrame, columns: Columns) -> DataFrame:
    """Select the declared columns in schema order and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"cast(`{name}` as {data_type}) as `{name}`"
            for name, data_type in columns.items()
        )
    )


def select_text_columns(
    df: DataFrame, passthrough_columns: Iterable[str], text_columns: Sequence[str]
) -> DataFrame:
    """Select ``passthrough_columns`` and ``text_columns``, adding any missing text column as null."""
    missing_columns = {
        name: F.lit(None).cast("string")
        for name in text_columns
        if name not in df.columns
    }
    return df.withColumns(missing_columns).select(*passthrough_columns, *text_columns)


def require_columns(
    df: DataFrame, required_columns: Iterable[str], table_name: str
) -> None:
    missing_columns = [name for name in required_columns if name not in df.columns]
    if missing_columns:
        raise ValueError(f"{table_name} lacks the columns {', '.join(missing_columns)}")
