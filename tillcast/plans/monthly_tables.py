"""Sorted exports, backfills and incremental updates of monthly count tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast import files, schema
from tillcast.files import Location
from tillcast.operators.monthly import (
    counts_from_totals,
    merged_totals,
    aggregate_monthly_counts,
    aggregate_monthly_totals,
)
from tillcast.operators.ordering import with_row_numbers
from tillcast.operators.sales import filter_valid_sales
from tillcast.periods import Period
from tillcast.schema import COUNT_COL, MONTH_COL, PAIR_KEYS, PAIR_MONTH_KEYS
from tillcast.scratch import materialize
from tillcast.sources.merged import MergedTable
from tillcast.sources.writers import get_partition_path, write_partitioned, write_table

_COLUMNS = (*PAIR_MONTH_KEYS, COUNT_COL, "item_price")
# Part file numbers are padded to five digits. Beyond that, lexicographic order no longer matches numeric order.
_MAX_ORDERED_PARTS = 100_000


def _compute_counts(raw: DataFrame, period: Period | None = None) -> DataFrame:
    return aggregate_monthly_counts(filter_valid_sales(raw, period)).select(*_COLUMNS)


def export_sorted_counts(raw: DataFrame, folder: Location) -> DataFrame:
    """Write the monthly counts as CSV part files sorted by month, shop and item, with row numbers starting at 1."""
    sort_keys = (MONTH_COL, *PAIR_KEYS)
    counts = _compute_counts(raw)
    if (
        int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        > _MAX_ORDERED_PARTS
    ):
        sorted_df = counts.repartitionByRange(
            _MAX_ORDERED_PARTS, *sort_keys
        ).sortWithinPartitions(*sort_keys)
    else:
        sorted_df = counts.orderBy(*sort_keys)
    numbered_df = with_row_numbers(sorted_df, "row_no", start=1).select(
        "row_no", *sort_keys, COUNT_COL, "item_price"
    )
    write_table(numbered_df, folder)
    return numbered_df


def store_counts(raw: DataFrame, folder: Location) -> None:
    """Write the monthly counts as a Parquet table partitioned by month."""
    write_partitioned(
        _compute_counts(raw).hint("rebalance", MONTH_COL), folder, MONTH_COL, "parquet"
    )


def read_counts(spark: SparkSession, folder: Location) -> DataFrame:
    """Read a table written by `store_counts`."""
    column_types = {name: schema.FEATURES_SCHEMA[name] for name in _COLUMNS}
    return (
        spark.read.schema(schema.to_ddl(column_types))
        .parquet(str(folder))
        .select(*_COLUMNS)
    )


def backfill_month(raw: DataFrame, folder: Location, year: int, month: int) -> None:
    """Rebuild one month of a `store_counts` table from all its sales, leaving other partitions unchanged.

    The existing partition stays readable until its replacement is fully written.
    """
    if not files.exists(raw.sparkSession, folder):
        raise FileNotFoundError(f"there is no monthly table in {folder}")
    period = Period.month(year, month)
    counts = materialize(_compute_counts(raw, period))
    if counts.isEmpty():
        # Dynamic partition overwrite only replaces partitions present in the new data.
        write_table(
            counts.drop(MONTH_COL),
            get_partition_path(folder, MONTH_COL, period.months[0]),
            "parquet",
        )
    else:
        writer = counts.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(MONTH_COL).parquet(str(folder))


@dataclass(frozen=True)
class IncrementalCounts:
    """Monthly counts updated incrementally from numbered batches of raw sales, including late-arriving records.

    The table stores uncapped totals, which are additive, so a merge writes only the rows affected by the batch.
    """

    spark: SparkSession
    folder: Location

    @property
    def table(self) -> MergedTable:
        max_batch_id = F.max("last_delivery").alias("last_delivery")
        return MergedTable(
            self.spark, self.folder, lambda df: merged_totals(df, max_batch_id)
        )

    def merge(self, batch_id: int, raw: DataFrame) -> None:
        """Merge a batch of raw sales. Idempotent: merging the same `batch_id` again is a no-op."""
        totals = aggregate_monthly_totals(filter_valid_sales(raw)).withColumn(
            "last_delivery", F.lit(batch_id).cast("bigint")
        )
        self.table.append(batch_id, totals)

    def read(self) -> DataFrame:
        """Return the current counts with `n_sales` and the highest contributing batch ID (`last_delivery`)."""
        counts = counts_from_totals(
            self.table.read(), keep=["n_sales", "last_delivery"]
        )
        return counts.select(
            *PAIR_MONTH_KEYS, "n_sales", COUNT_COL, "item_price", "last_delivery"
        )
