"""Streaming jobs that route and aggregate incoming raw sales."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import sum_columns
from tillcast.operators.catalog import Catalog
from tillcast.operators.monthly import (
    counts_from_totals,
    merged_totals,
    aggregate_monthly_totals,
)
from tillcast.operators.sales import assign_splits, filter_valid_sales
from tillcast.periods import Windows
from tillcast.scratch import cached
from tillcast.sources.merged import MergedTable
from tillcast.streaming.jobs import StreamJob


@dataclass(frozen=True)
class SalesRouter(StreamJob):
    """Appends each record once, with its raw date string, to a `split` partition: its window, 'outside' or 'unreadable'."""

    windows: Windows

    def read(self) -> DataFrame:
        return self._appended("sales").drop("batch")

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._append_to(
            "sales", assign_splits(batch_df, self.windows), batch_id, "split"
        )


@dataclass(frozen=True)
class StreamingMonthlyFeatures(StreamJob):
    """Updates monthly features incrementally. Each micro-batch writes one row per shop, item and month it has sales for."""

    catalog: Catalog

    def read(self) -> DataFrame:
        return self.catalog.describe(counts_from_totals(self._totals.read()))

    @property
    def _totals(self) -> MergedTable:
        return self._table("totals", merged_totals)

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._totals.append(
            batch_id, aggregate_monthly_totals(filter_valid_sales(batch_df))
        )


@dataclass(frozen=True)
class DailyShopTotals(StreamJob):
    """Maintains sale counts and units per shop and day. Late-arriving sales are counted and stored separately.

    A sale is late if it is loaded more than `grace_days` after its sale date. Lateness is evaluated per record
    rather than with a watermark, which a single bad timestamp could advance past all subsequent sales.
    """

    grace_days: int = 7

    def read(self) -> DataFrame:
        return self._totals.read()

    def late_sales(self) -> DataFrame:
        """Return the late-arriving sales, each with the `batch` it arrived in."""
        return self._appended("late")

    @property
    def _totals(self) -> MergedTable:
        agg_exprs = sum_columns(["n_sales", "units", "n_late", "late_units"])
        return self._table(
            "totals", lambda df: df.groupBy("shop_id", "sale_day").agg(*agg_exprs)
        )

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        quantity = F.col("item_cnt_day")
        is_late = F.datediff("loaded_at", "sale_day") > self.grace_days
        metric_cols = {
            "n_sales": F.when(is_late, 0).otherwise(1),
            "units": F.when(is_late, 0.0).otherwise(quantity),
            "n_late": F.when(is_late, 1).otherwise(0),
            "late_units": F.when(is_late, quantity).otherwise(0.0),
        }
        with cached(filter_valid_sales(batch_df)) as sales_df:
            self._append_to("late", sales_df.where(is_late), batch_id)
            self._totals.append(
                batch_id, self._totals.combine(sales_df.withColumns(metric_cols))
            )
