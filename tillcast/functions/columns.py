"""General helpers for building column expressions."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def compute_once(expression: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse its value instead of recomputing it.

    Spark inlines a regular column's expression into every predicate that references it. Generator output
    is not inlined, which makes a scan that filters on parsed dates more than twice as fast.
    """
    return F.explode(F.array(expression))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once regardless of how often `func` references it."""
    return F.transform(F.array(value), func)[0]


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in a single call, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
