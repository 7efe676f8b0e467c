"""Helpers for evaluating an expensive expression only once per row.

The optimizer inlines a column's expression into every filter and lambda that references it. For JSON
parsing, regular expressions and Python UDFs, that multiplies the cost of a scan.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so the optimizer cannot inline it downstream. Select the result as a top-level column."""
    return F.explode(F.array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]
