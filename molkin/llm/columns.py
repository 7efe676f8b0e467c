"""Helpers for adding computed columns to DataFrames with arbitrary schemas."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from molkin.frames import quoted

SLICE_BYTES = 1024 * 1024

Fields = dict[str, pa.Array | np.ndarray | list]


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    while name.lower() in {column.lower() for column in df.columns}:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as columns, replacing any with the same name."""
    field_names = {
        name.lower() for name in df.select(struct_col).schema[0].dataType.names
    }
    return df.select(
        *(quoted(name) for name in df.columns if name.lower() not in field_names),
        F.inline(F.array(struct_col)),
    )


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about ``max_bytes`` of text to bound task memory. Individual texts are never split."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
        // max_bytes
    )
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return map(slice, boundaries, boundaries[1:])


def apply_text_kernel(kernel: Callable[[pa.Array], Fields], schema_ddl: str) -> Column:
    """Apply ``kernel`` to the ``text`` column one row slice at a time, returning a struct of type ``schema_ddl``."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def to_struct_array(values: Fields) -> pa.StructArray:
        arrays = [pa.array(values[field.name], field.type) for field in arrow_fields]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    @F.arrow_udf(schema)
    def run_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                to_struct_array(kernel(texts[row_slice]))
                for row_slice in text_slices(texts)
            ]
        )

    return run_kernel(text_or_empty())
