"""Numeric expressions and error metrics with explicit handling of missing values."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions.columns import ColumnOrName, as_column

# Monthly counts and their forecasts are clipped to this range.
COUNT_FLOOR = 0.0
COUNT_CAP = 20.0


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return F.when(F.abs(value) < math.inf, value)


def is_positive(value: ColumnOrName) -> Column:
    """Check whether a value is finite and positive. Spark orders NaN above infinity, so NaN is also rejected."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def is_non_negative(value: ColumnOrName) -> Column:
    """Check whether a value is finite and non-negative."""
    value = as_column(value)
    return (value >= 0) & (value < math.inf)


def clip(
    value: ColumnOrName, low: float = COUNT_FLOOR, high: float = COUNT_CAP
) -> Column:
    """Clip a value to [low, high]. Unlike `least` and `greatest`, this preserves nulls."""
    value = as_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_columns(names: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in names]


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum `value` over the rows that match the condition, returning 0 if none match."""
    return zero_if_null(F.sum(F.when(condition, as_column(value))))


def mean_squared_error(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Return the mean squared error aggregate, which is null for empty input.

    Null or non-finite values fail the job, since skipping them would hide an error.
    """
    error = F.coalesce(
        finite_or_null(as_column(predicted) - as_column(actual)),
        F.raise_error("cannot measure the error of a missing or non-finite value"),
    )
    return F.avg(F.pow(error, 2))


def rmse(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Return the square root of the `mean_squared_error` aggregate."""
    return F.sqrt(mean_squared_error(actual, predicted))
