"""Join and repartitioning helpers for skewed data."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.columns import ColumnOrName

# Iterative training launches every task hundreds of times, so the overhead of tiny tasks outweighs the added parallelism.
_FEWEST_ROWS_PER_TASK = 20_000
_MAX_ROWS_PER_TASK = 1_000_000


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a lookup table on numeric keys, tolerating skew from hot or null keys in `df`.

    No broadcast hint is used: Spark broadcasts the lookup table if it is below the session's threshold.
    Otherwise adaptive query execution (AQE) splits skewed partitions across tasks, but only if both sides
    come directly from a shuffle. A table just aggregated on the same keys would skip its shuffle and
    disable this skew join optimization, so a hash of the keys is added as a join key to force the shuffle.
    """
    key_hash = F.hash(*(F.col(key).try_cast("double") for key in keys))
    left, right = (side.withColumn("_key_hash", key_hash) for side in (df, lookup))
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")


def repartition_for_fanout(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Repartition across all shuffle partitions before a step that fans out rows.

    AQE sizes tasks by their input, so it would coalesce a small input into one task however large the output.
    An explicit partition count prevents this.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n_partitions, *keys)


def get_iterative_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count of one per core, adjusted to avoid very small or very large tasks."""
    n_cores = spark.sparkContext.defaultParallelism
    return max(
        1,
        math.ceil(
            min(
                n_rows / _FEWEST_ROWS_PER_TASK,
                max(n_cores, n_rows / _MAX_ROWS_PER_TASK),
            )
        ),
    )


def get_balanced_task_count(
    spark: SparkSession, n_rows: int, most_rows_per_task: int
) -> int:
    """Return the smallest multiple of the core count that satisfies `most_rows_per_task`, capped to avoid tiny tasks."""
    n_cores = spark.sparkContext.defaultParallelism
    n_waves = math.ceil(n_rows / most_rows_per_task / n_cores)
    return max(1, min(math.ceil(n_rows / _FEWEST_ROWS_PER_TASK), n_waves * n_cores))


def repartition_for_iteration(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition and sort within partitions by `keys`, for repeated scans during iterative training."""
    return df.repartition(
        get_iterative_task_count(df.sparkSession, n_rows), *keys
    ).sortWithinPartitions(*keys)
