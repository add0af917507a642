"""Exact quantiles for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.columns import constant_array
from tillcast.scratch import materialize


def _explode_quantile_steps(
    df: DataFrame, steps: Sequence[int], n_quantiles: int
) -> DataFrame:
    """Emit one row for each requested quantile `step` whose rank falls in (n_before, n_before + n]."""
    first_step = F.expr(f"n_before * {n_quantiles} div n_total + 1")
    last_step = F.expr(f"(n_before + n) * {n_quantiles} div n_total")
    exploded = df.where(first_step <= last_step).withColumn(
        "step", F.explode(F.sequence(first_step, last_step))
    )
    return exploded.where(
        F.array_contains(constant_array(steps, "bigint"), F.col("step"))
    )


def compute_exact_quantiles(
    frequencies: DataFrame,
    keys: Sequence[str],
    steps: Sequence[int],
    n_quantiles: int = 100,
) -> DataFrame:
    """Return the value at rank ceil(n_total * step / n_quantiles) for each group and step.

    `frequencies` holds the count `n` of each `value` per group; `keys` must be non-null. The result contains
    the keys, `step`, `value` and the group's `n_total`.

    Values are range partitioned, so a large group spans many evenly sized partitions. Cumulative counts
    identify the ranges that contain a target rank, and only those are sorted, each independently.
    """
    partitioned = materialize(
        frequencies.repartitionByRange(*keys, "value").withColumn(
            "range_no", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*keys)
    range_keys = [*keys, "range_no"]
    range_counts = (
        partitioned.groupBy(*range_keys)
        .agg(F.sum("n").alias("n"))
        .withColumn("n_total", F.sum("n").over(group_window))
        .withColumn(
            "n_before", F.sum("n").over(group_window.orderBy("range_no")) - F.col("n")
        )
    )
    target_ranges = (
        _explode_quantile_steps(range_counts, steps, n_quantiles)
        .drop("n", "step")
        .distinct()
    )
    cumulative_window = (
        Window.partitionBy(*range_keys)
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    n_before = F.col("n_before") + F.sum("n").over(cumulative_window) - F.col("n")
    candidates = partitioned.join(target_ranges, range_keys).withColumn(
        "n_before", n_before
    )
    return _explode_quantile_steps(candidates, steps, n_quantiles).select(
        *keys, "step", "value", "n_total"
    )
