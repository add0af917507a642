"""Quantile binning of input features into a bounded number of bins, whose edges are the trees' candidate splits."""

import math
import sys
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import finite_or_null
from tillcast.models.examples import as_number, get_sample_weight
from tillcast.operators.joins import join_lookup
from tillcast.operators.quantiles import compute_exact_quantiles
from tillcast.scratch import materialize

_FLOAT32_ROUNDOFF = 2.0**-24


def value_columns(input_cols: Sequence[str]) -> list[str]:
    """Return internal column names for the inputs cast to double, SQL-safe regardless of the original names."""
    return [f"_value_{i}" for i in range(len(input_cols))]


def bin_columns(input_cols: Sequence[str]) -> list[str]:
    """Return internal column names for the inputs' bin indices."""
    return [f"_bin_{i}" for i in range(len(input_cols))]


def with_values(df: DataFrame, input_cols: Sequence[str]) -> DataFrame:
    """Add the inputs as doubles, under the `value_columns` names that the fitted pipeline stages expect."""
    return df.withColumns(
        dict(zip(value_columns(input_cols), map(as_number, input_cols), strict=True))
    )


def _round_to_float32(value: Column) -> Column:
    """Round non-integer values to single precision, so that floating-point error in a mean cannot change its bin."""
    return F.when(value == F.rint(value), value).otherwise(
        value.cast("float").cast("double")
    )


def _add_epsilon(value: Column) -> Column:
    return (
        value
        + F.least(F.abs(value) * _FLOAT32_ROUNDOFF, F.lit(0.5))
        + sys.float_info.min
    )


def explode_nested_groups(df: DataFrame, group_col: str, n_nested: int) -> DataFrame:
    """Replicate each row into its own group and every later one, for `n_nested` groups numbered from 0."""
    return df.withColumn(
        group_col, F.explode(F.sequence(group_col, F.lit(n_nested - 1)))
    )


def compute_bin_edges(
    examples: DataFrame,
    input_cols: Sequence[str],
    max_bins: int,
    by: Sequence[str] = (),
    n_nested: int = 0,
) -> DataFrame:
    """Compute `edges` per group: for each input, the ascending values at which a new bin starts.

    The edges are exact quantiles, so they are independent of row order and partitioning. An input with at most
    `max_bins` distinct values gets one bin per value. Otherwise, values are weighted by the square root of their
    frequency, which keeps a dominant value from using up all the bins. See `explode_nested_groups` for `n_nested`.
    """
    values = F.posexplode(
        F.array(*(_round_to_float32(as_number(name)) for name in input_cols))
    ).alias("input_no", "value")
    keys = [*by, "input_no"]
    unpivoted = examples.select(*by, get_sample_weight(examples).alias("n"), values)
    frequencies = unpivoted.groupBy(*keys, "value").agg(F.sum("n").alias("n"))
    if n_nested:
        frequencies = (
            explode_nested_groups(frequencies, *by, n_nested)
            .groupBy(*keys, "value")
            .agg(F.sum("n").alias("n"))
        )
    frequencies = materialize(frequencies)
    weight = F.when(F.col("count") > max_bins, F.ceil(F.sqrt("n"))).otherwise(1)
    weighted = join_lookup(
        frequencies, frequencies.groupBy(*keys).count(), keys
    ).select(*keys, "value", weight.alias("n"))
    return (
        compute_exact_quantiles(weighted, keys, range(1, max_bins), max_bins)
        .groupBy(*keys)
        .agg(
            F.sort_array(
                F.collect_set(finite_or_null(_add_epsilon(F.col("value"))))
            ).alias("edges")
        )
        .groupBy(*by)
        .agg(
            F.sort_array(F.collect_list(F.struct("input_no", "edges")))["edges"].alias(
                "edges"
            )
        )
    )


def fit_bucketizer(
    examples: DataFrame, input_cols: Sequence[str], max_bins: int
) -> Bucketizer:
    """Fit a `Bucketizer` that maps the `value_columns` to the `bin_columns`, with bins from 1 to `max_bins`."""
    edges = compute_bin_edges(examples, input_cols, max_bins).first().edges
    if not edges:
        raise ValueError("there are no examples to fit a model on")
    # Leave bin 0 empty: MLlib infers the weight of zeros from a sample and can miss that bin.
    splits = [
        [-math.inf, -sys.float_info.max, *inner_edges, math.inf]
        for inner_edges in edges
    ]
    return Bucketizer(
        splitsArray=splits,
        inputCols=value_columns(input_cols),
        outputCols=bin_columns(input_cols),
        handleInvalid="keep",
    )
