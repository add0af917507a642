"""Streaming jobs that generate or evaluate forecasts incrementally."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.files import Location
from tillcast.functions.numbers import clip, zero_if_null, sum_where, sum_columns
from tillcast.models.forecaster import Forecaster
from tillcast.operators.baselines import RECENCY_COLS, get_latest_records
from tillcast.operators.joins import join_lookup
from tillcast.operators.ordering import get_latest_per_key
from tillcast.operators.sales import filter_valid_sales
from tillcast.periods import Period
from tillcast.schema import COUNT_COL, PAIR_KEYS
from tillcast.scratch import materialize
from tillcast.sources.merged import MergedTable
from tillcast.streaming.jobs import StreamJob

# Micro-batch IDs start at 0, so -1 is reserved for a table's initial rows.
_INITIAL_BATCH_ID = -1
# Errors are added and later subtracted, so use decimals to avoid floating-point drift.
_EXACT_DECIMAL_TYPE = "decimal(37, 18)"


@dataclass(frozen=True)
class StreamingLastValueForecast(StreamJob):
    """Maintains each grid row's last-value forecast from `month`. Older records never overwrite newer ones.

    Each micro-batch writes its latest record per shop-item pair. The grid is only joined at read time.
    """

    grid: DataFrame
    month: Period

    def read(self) -> DataFrame:
        joined_df = join_lookup(self.grid, self._latest.read(), PAIR_KEYS)
        return joined_df.select(
            "grid_id", zero_if_null(clip("item_cnt_day")).alias(COUNT_COL), "row_seq"
        )

    @property
    def _latest(self) -> MergedTable:
        return self._table(
            "latest", lambda df: get_latest_per_key(df, PAIR_KEYS, RECENCY_COLS)
        )

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._latest.append(
            batch_id, get_latest_records(batch_df, self.month, "item_cnt_day")
        )


@dataclass(frozen=True)
class StreamingForecastEvaluator(StreamJob):
    """Tracks each shop's RMSE as sales for `month` arrive.

    `forecast` is the grid with a `prediction` column. It is saved on the first run and not read again. Each
    micro-batch looks up the shop-item pairs it has sales for and writes their new counts and per-shop error deltas.
    """

    forecast: DataFrame
    month: Period

    def read(self) -> DataFrame:
        rmse = F.sqrt(F.col("squared_error").cast("double") / F.col("n_rows"))
        return self._errors.read().select(
            "shop_id", "n_rows", "n_sold", rmse.alias("rmse")
        )

    @property
    def _pairs(self) -> MergedTable:
        """State per shop-item pair. `units` only increases, so the row with the highest value is the latest."""
        return self._table(
            "pairs", lambda df: get_latest_per_key(df, PAIR_KEYS, ["units"])
        )

    @property
    def _errors(self) -> MergedTable:
        agg_exprs = sum_columns(["n_rows", "n_sold", "squared_error"])
        return self._table(
            "errors", lambda deltas_df: deltas_df.groupBy("shop_id").agg(*agg_exprs)
        )

    def _open(self) -> None:
        # The mean and variance of a pair's predictions are enough to compute their squared error against any count.
        pred_stats = F.avg("prediction").alias("mean"), F.var_pop("prediction").alias(
            "variance"
        )
        pairs_df = (
            self.forecast.dropna(subset=["shop_id"])
            .groupBy(*PAIR_KEYS)
            .agg(F.count("*").alias("n_rows"), *pred_stats)
        )
        self._pairs.append(_INITIAL_BATCH_ID, pairs_df.withColumn("units", F.lit(0.0)))
        errors_df = (
            self._pairs.uncombined()
            .groupBy("shop_id")
            .agg(*sum_columns(["n_rows"]), _squared_error_delta("units"))
        )
        self._errors.append(
            _INITIAL_BATCH_ID, errors_df.withColumn("n_sold", F.lit(0).cast("bigint"))
        )

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        sold_df = materialize(
            filter_valid_sales(batch_df, self.month)
            .groupBy(*PAIR_KEYS)
            .agg(F.sum("item_cnt_day").alias("sold"))
        )
        matched_df = self._pairs.combine(
            self._pairs.uncombined().join(sold_df, list(PAIR_KEYS))
        )
        updated_df = materialize(
            matched_df.withColumns(
                {"before": F.col("units"), "units": F.col("units") + F.col("sold")}
            )
        )
        deltas_df = updated_df.groupBy("shop_id").agg(
            F.lit(0).cast("bigint").alias("n_rows"),
            sum_where(F.col("before") == 0, "n_rows").alias("n_sold"),
            _squared_error_delta("units", instead_of="before"),
        )
        # Write the errors first: until the pairs are written, a retried batch still reads their previous counts.
        self._errors.append(batch_id, deltas_df)
        self._pairs.append(batch_id, updated_df.drop("sold", "before"))


def _squared_error_delta(units_col: str, instead_of: str | None = None) -> Column:
    """Sum the squared error of the pairs' grid rows against `units_col`, minus that against `instead_of` if given."""

    def squared_error(count_col: str) -> Column:
        return (
            F.col("n_rows")
            * (F.col("variance") + F.pow(F.col("mean") - clip(count_col), 2))
        ).cast(_EXACT_DECIMAL_TYPE)

    return F.sum(
        squared_error(units_col) - squared_error(instead_of)
        if instead_of
        else squared_error(units_col)
    ).alias("squared_error")


@dataclass(frozen=True)
class StreamingModelScorer(StreamJob):
    """Scores incoming rows with a saved model and appends them. `prediction` is clipped, or null if a feature is missing."""

    model_location: Location

    def read(self) -> DataFrame:
        return self._appended("scores").drop("batch")

    @cached_property
    def _model(self) -> Forecaster:
        return Forecaster.load(self.spark, self.model_location)

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._append_to(
            "scores",
            self._model.score(batch_df, clipped=True, allow_missing=True),
            batch_id,
        )
