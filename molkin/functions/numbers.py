"""Strict number parsing, and arithmetic that ignores non-finite values."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts also accept forms like "1d", "0x1p3" and "NaN", which these patterns reject.
_DECIMAL = r"\A *[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)? *\z"
_INTEGER = r"\A *[+-]?\d+ *\z"

_SUMMATION_TOLERANCE = 1e-10


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) <= sys.float_info.max, value)


def try_cast_text(text: Column, data_type: str) -> Column:
    """Cast text to ``double``, ``int`` or ``string``. Numeric casts return null for invalid or non-finite values."""
    if data_type == "double":
        return F.when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))
    if data_type == "int":
        return F.when(text.rlike(_INTEGER), text.try_cast("int"))
    if data_type == "string":
        return text
    raise ValueError(f"Cannot read text as {data_type}")


def rounded_mean(value: Column, decimal_places: int = 4) -> Column:
    """Aggregate the finite values to their mean, rounding half away from zero.

    A mean within floating-point summation error of a rounding tie is treated as a tie, so the result
    does not depend on the order in which partial sums are combined.
    """
    mean = F.avg(finite_or_null(value))
    return F.round(mean + F.signum(mean) * _SUMMATION_TOLERANCE, decimal_places)
