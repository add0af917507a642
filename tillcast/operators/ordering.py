"""Ranking and row numbering without shuffling an entire table or group into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.columns import ColumnOrName, constant_array
from tillcast.schema import quoted
from tillcast.scratch import checkpoint

# monotonically_increasing_id() stores the row index in this many low bits and the partition ID in the upper bits.
_ROW_BITS = 33


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the greatest `order_cols` values.

    The remaining columns break ties, so the result is independent of input order. Each task shuffles
    only one row per key, and partial results can be merged by applying this function to their union.
    """
    tiebreak_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    record = F.struct(*map(quoted, (*order_cols, *tiebreak_cols)))
    return (
        df.groupBy(*keys).agg(F.max(record).alias("_latest")).select(*keys, "_latest.*")
    )


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows of each group, with their 1-based rank in `rank_col`.

    Spark also applies the limit before the shuffle, so each task shuffles at most `n` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return (
        df.withColumn(rank_col, row_number)
        .where(F.col(rank_col) <= n)
        .withColumn(rank_col, F.col(rank_col).cast("bigint"))
    )


def with_row_numbers(
    sorted_df: DataFrame, output_col: str, start: int = 0
) -> DataFrame:
    """Number sorted rows consecutively from `start`, preserving their order and partitioning.

    Each row's index within its partition is offset by the sizes of the preceding partitions. The DataFrame
    is checkpointed first, since recomputing the sort could change the partition boundaries.
    """
    indexed_df = checkpoint(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=start,
    )
    row_index = F.col(output_col).bitwiseAND((1 << _ROW_BITS) - 1)
    return indexed_df.withColumn(
        output_col, constant_array(offsets, "bigint")[partition_id] + row_index
    )
