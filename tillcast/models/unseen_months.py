"""Forecasting for future months, where neither the pairs that will sell nor their prices are known."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.dates import month_of_index
from tillcast.functions.numbers import zero_if_null, sum_where
from tillcast.models.examples import LABEL_COL, WEIGHT_COL
from tillcast.models.fitting import fit_boosted_trees
from tillcast.models.forecaster import Forecaster
from tillcast.models.settings import STANDARD_SETTINGS, BoostingSettings
from tillcast.operators.grid import (
    count_grid_rows_per_pair,
    join_to_grid,
    with_month_columns,
)
from tillcast.operators.joins import join_lookup
from tillcast.periods import Period
from tillcast.schema import COUNT_COL, MONTH_COL, PAIR_KEYS, PAIR_MONTH_KEYS
from tillcast.scratch import materialize

LAGS = (1, 2, 3)


def score_future_month(
    model: Forecaster,
    grid: DataFrame,
    examples: DataFrame,
    month: Period,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Score the grid for a future `month` with a model trained on same-month features.

    Price and category are imputed with the mean price and minimum category ID from the item's latest
    prior month with examples. Rows with a null shop or no prior examples get a prediction of 0.
    Returns `grid_id`, the `keep` columns, `item_price` and a clipped `prediction`.
    """
    item_months = (
        examples.where(F.col(MONTH_COL) < month.months[0])
        .groupBy("item_id", MONTH_COL)
        .agg(
            F.avg("item_price").alias("item_price"),
            F.min("item_category_id").alias("item_category_id"),
        )
    )
    # Months are unique per item, so a per-column max_by is safe. Selecting whole rows would force a full sort.
    latest_aggs = (
        F.max_by(name, MONTH_COL).alias(name)
        for name in ("item_price", "item_category_id")
    )
    latest_per_item = item_months.groupBy("item_id").agg(*latest_aggs)
    features = with_month_columns(
        join_lookup(grid, latest_per_item, ["item_id"]), month
    )
    return model.score(features, clipped=True, allow_missing=True).select(
        "grid_id",
        *keep,
        F.when(F.col("shop_id").isNotNull(), F.col("item_price")).alias("item_price"),
        zero_if_null("prediction").alias("prediction"),
    )


def _lag_column_name(lag: int) -> str:
    return f"lag_{lag}" if lag else LABEL_COL


def build_lagged_examples(
    counts: DataFrame, grid: DataFrame, months: range, lags: Sequence[int] = LAGS
) -> DataFrame:
    """Build training examples with lag features for every grid row in each of `months`.

    Most examples are all zeros and most others are duplicates, so identical ones are collapsed into a weighted row.
    All-zero examples are never generated individually: their weight is the grid size minus the other weights.
    """
    offsets = (0, *lags)
    value_cols = [_lag_column_name(lag) for lag in offsets]
    nonzero_examples = materialize(
        counts.join(count_grid_rows_per_pair(grid), list(PAIR_KEYS))
        .withColumn("lag", F.explode(F.lit(list(offsets))))
        .withColumn(MONTH_COL, F.col(MONTH_COL) + F.col("lag"))
        .where(F.col(MONTH_COL).between(months[0], months[-1]))
        .groupBy(*PAIR_MONTH_KEYS, "n_listings")
        .agg(
            *(
                sum_where(F.col("lag") == lag, COUNT_COL).alias(_lag_column_name(lag))
                for lag in offsets
            )
        )
        .groupBy(MONTH_COL, *value_cols)
        .agg(F.sum("n_listings").alias(WEIGHT_COL))
    )
    zero_examples = (
        grid.sparkSession.range(months.start, months.stop)
        .toDF(MONTH_COL)
        .join(
            nonzero_examples.groupBy(MONTH_COL).agg(
                F.sum(WEIGHT_COL).alias("n_with_sales")
            ),
            MONTH_COL,
            "left",
        )
        .select(
            MONTH_COL, (grid.count() - zero_if_null("n_with_sales")).alias(WEIGHT_COL)
        )
        .withColumns(dict.fromkeys(value_cols, F.lit(0.0)))
        .where(F.col(WEIGHT_COL) > 0)
    )
    return nonzero_examples.unionByName(zero_examples).select(
        *value_cols, month_of_index(MONTH_COL).alias("date_month"), WEIGHT_COL
    )


def forecast_from_history(
    counts: DataFrame,
    grid: DataFrame,
    history: Period,
    settings: BoostingSettings = STANDARD_SETTINGS,
    lags: Sequence[int] = LAGS,
) -> DataFrame:
    """Return each grid row's count and `val_prediction` for the last month of `history`, and next month's `forecast`.

    The last month is excluded from training and lag features use only prior months, so the error of
    `val_prediction` over the grid is a true holdout error.
    """
    holdout_month = history.months[-1]
    counts = materialize(
        counts.where(history.touches_month(F.col(MONTH_COL))).select(
            *PAIR_MONTH_KEYS, COUNT_COL
        )
    )
    examples = build_lagged_examples(counts, grid, history.months[max(lags) : -1], lags)
    model = fit_boosted_trees(materialize(examples), settings)

    target_months = {"val_prediction": holdout_month, "forecast": holdout_month + 1}
    count_cols = {
        month: f"count_{holdout_month - month}"
        for month in range(holdout_month - max(lags), holdout_month + 1)
    }
    recent_counts = (
        counts.where(F.col(MONTH_COL) >= min(count_cols))
        .groupBy(*PAIR_KEYS)
        .agg(
            *(
                sum_where(F.col(MONTH_COL) == month, COUNT_COL).alias(name)
                for month, name in count_cols.items()
            )
        )
    )
    df = join_to_grid(grid, recent_counts, *count_cols.values())
    for output_col, month in target_months.items():
        feature_exprs = {
            _lag_column_name(lag): F.col(count_cols[month - lag]) for lag in lags
        }
        feature_exprs["date_month"] = month_of_index(F.lit(month))
        df = model.score(df.withColumns(feature_exprs), output_col, clipped=True)
    return df.select(
        "grid_id", F.col(count_cols[holdout_month]).alias(COUNT_COL), *target_months
    )
