"""Queries that fit, apply, compare and explain models of the monthly counts."""

from collections.abc import Mapping
from dataclasses import replace
from operator import itemgetter
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast import files
from tillcast.files import Location
from tillcast.models import diagnostics
from tillcast.models.examples import filter_to_months
from tillcast.models.explanations import explain
from tillcast.models.factors import fit_factors
from tillcast.models.fitting import fit_boosted_trees, fit_random_forest
from tillcast.models.forecaster import Forecaster
from tillcast.models.per_shop import fit_per_shop
from tillcast.models.selection import backtest_rolling_origin
from tillcast.models.settings import STANDARD_SETTINGS, BoostingSettings
from tillcast.models.stumps import fit_stumps
from tillcast.models.unseen_months import score_future_month
from tillcast.operators import baselines, evaluation
from tillcast.periods import (
    FORECAST_MONTH,
    HISTORY,
    THREE_WAY,
    TRADING_HISTORY,
    TRAIN_VAL,
    Period,
)
from tillcast.plans import forecasts
from tillcast.queries.warehouse import Warehouse
from tillcast.schema import COUNT_COL, MONTH_COL, PAIR_KEYS
from tillcast.scratch import materialize, generate_output_path
from tillcast.sources.results import create_result_dataframe
from tillcast.sources.writers import write_submission

EXAMPLE_COLUMNS = (*PAIR_KEYS, "item_category_id", COUNT_COL)
MODEL_INPUTS = (
    *PAIR_KEYS,
    "item_category_id",
    MONTH_COL,
    "date_year",
    "date_month",
    "item_price",
)
TUNING_CANDIDATES = tuple(
    replace(STANDARD_SETTINGS, n_estimators=n, max_depth=depth)
    for n in (50, 100)
    for depth in (3, 5)
)
# Huber loss with row subsampling. Stops early once five trees together reduce the holdout loss by less than 0.01.
ROBUST_SETTINGS = {
    "loss": "huber",
    "n_estimators": 200,
    "subsample": 0.8,
    "n_iter_no_change": 5,
    "tol": 0.01,
}


def train_and_val(
    spark: SparkSession, data_dir: Location
) -> tuple[DataFrame, DataFrame]:
    """Return the training and validation examples, built in a single pass over the sales."""
    examples_df = Warehouse(spark, data_dir).examples(HISTORY)
    return filter_to_months(examples_df, TRAIN_VAL["train"]), filter_to_months(
        examples_df, TRAIN_VAL["val"]
    )


def score_with_saved_model(
    spark: SparkSession, data_dir: Location, output: Location | None = None
) -> DataFrame:
    """Fit and save a model, then write all examples with its predictions from before and after reloading it."""
    output = output or generate_output_path(spark, "scores")
    examples_df = Warehouse(spark, data_dir).examples(HISTORY)
    model = fit_boosted_trees(filter_to_months(examples_df, TRAIN_VAL["train"]))
    model_location = files.join(output, forecasts.MODEL)
    model.save(spark, model_location)
    pre_save_df = model.score(examples_df, "prediction_before_save")
    scored_df = forecasts.score_and_store(
        spark, model_location, pre_save_df, files.join(output, "scores")
    )
    return scored_df.select(
        MONTH_COL,
        *EXAMPLE_COLUMNS,
        "prediction_before_save",
        "prediction",
        "clipped_prediction"
    )


def score_test_grid(
    spark: SparkSession, data_dir: Location, output: Location | None = None
) -> DataFrame:
    """Write a submission with the boosted model's prediction for every grid row in the forecast month."""
    warehouse = Warehouse(spark, data_dir)
    examples_df = warehouse.examples(Period.before(FORECAST_MONTH.start))
    model = fit_boosted_trees(filter_to_months(examples_df, TRAIN_VAL["train"]))
    scored_df = materialize(
        score_future_month(model, warehouse.grid(), examples_df, FORECAST_MONTH)
    )
    write_submission(scored_df, output or generate_output_path(spark, "submission"))
    return scored_df


def grid_forecast_from_history(
    spark: SparkSession, data_dir: Location, output: Location | None = None
) -> DataFrame:
    """Write next month's submission from a model trained on lagged counts, and record its true holdout error."""
    warehouse = Warehouse(spark, data_dir)
    output = output or generate_output_path(spark, "history-forecast")
    return forecasts.submit_from_history(
        warehouse.counts(TRADING_HISTORY), warehouse.grid(), output, TRADING_HISTORY
    )


def model_against_baselines(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compare the grid error of the boosted model and each baseline, with no leakage from the validation month.

    The standard evaluation leaks which pairs had sales. This measures the model without that information.
    """
    warehouse = Warehouse(spark, data_dir)
    train_period = TRAIN_VAL["train"]
    val_month = TRAIN_VAL["val"]
    raw_df = warehouse.raw_sales()
    counts_df = materialize(warehouse.counts(HISTORY))
    grid_df = materialize(
        evaluation.with_actuals(warehouse.grid(), raw_df, val_month, counts_df)
    )
    train_df = warehouse.examples(train_period, counts_df)
    candidates = {
        "boosted_trees": score_future_month(
            fit_boosted_trees(train_df), grid_df, train_df, val_month, keep=[COUNT_COL]
        ),
        "last_value": baselines.last_value_forecast(
            raw_df, grid_df, val_month.month_before()
        ),
        "previous_month": baselines.previous_month_forecast(
            raw_df, grid_df, val_month.month_before(), counts_df
        ),
        "smoothed": baselines.smoothed_forecast(
            raw_df, grid_df, train_period, counts=counts_df
        ),
        "zero": grid_df.withColumn("prediction", F.lit(0.0)),
    }
    return evaluation.rank_forecasts(candidates)


def boosting_loss_curve(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute the training and validation error after each boosting round, to help choose the number of trees."""
    train_df, val_df = train_and_val(spark, data_dir)
    return diagnostics.compute_loss_curve(fit_boosted_trees(train_df), train_df, val_df)


def feature_importance(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Rank the boosted model's features by importance."""
    train_df = Warehouse(spark, data_dir).examples(TRAIN_VAL["train"])
    return diagnostics.compute_feature_importance(fit_boosted_trees(train_df), train_df)


def explain_predictions(
    spark: SparkSession, data_dir: Location, model_location: Location | None = None
) -> DataFrame:
    """Compute each MODEL_INPUTS feature's contribution to a saved model's prediction for each validation example.

    If `model_location` is not given, the standard model is fitted and saved first.
    """
    train_df, val_df = train_and_val(spark, data_dir)
    if model_location is None:
        model_location = generate_output_path(spark, "model")
        fit_boosted_trees(train_df).save(spark, model_location)
    model = Forecaster.load(spark, model_location)
    ordered_contributions = F.array(
        *(F.col("contributions")[model.inputs.index(name)] for name in MODEL_INPUTS)
    )
    return explain(model, val_df).select(
        *EXAMPLE_COLUMNS,
        "prediction",
        "base_value",
        ordered_contributions.alias("contributions")
    )


def tune_model_settings(
    spark: SparkSession, data_dir: Location, output: Location | None = None
) -> DataFrame:
    """Grid search tree count and depth on the three-way split, then test and save only the best model."""
    examples_df = Warehouse(spark, data_dir).examples(HISTORY)
    train_df, val_df, test_df = (
        filter_to_months(examples_df, period) for period in THREE_WAY.values()
    )
    trials = forecasts.tune_hyperparameters(
        train_df,
        val_df,
        test_df,
        TUNING_CANDIDATES,
        output or generate_output_path(spark, "tuning"),
    )
    get_report_fields = itemgetter(
        "n_estimators", "max_depth", "base_val_rmse", "val_rmse", "is_best", "test_rmse"
    )
    return create_result_dataframe(
        spark,
        [get_report_fields(trial | trial["settings"]) for trial in trials],
        "n_trees bigint, max_depth bigint, base_val_rmse double, val_rmse double, is_best boolean, test_rmse double",
    )


def rolling_origin_evaluation(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Backtest the model on each of the last three full months, refitting on the preceding months each time."""
    return backtest_rolling_origin(
        Warehouse(spark, data_dir).examples(HISTORY), HISTORY.months[-3:]
    )


def random_forest_forecast(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Score the validation examples with a random forest, a challenger to the boosted model."""
    train_df, val_df = train_and_val(spark, data_dir)
    return (
        fit_random_forest(train_df)
        .score(val_df, clipped=True)
        .select(*EXAMPLE_COLUMNS, "prediction")
    )


def per_shop_models(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Fit one model per shop and score each validation example with its shop's model."""
    train_df, val_df = train_and_val(spark, data_dir)
    return (
        fit_per_shop(train_df)
        .score(val_df)
        .select(*EXAMPLE_COLUMNS, "n_train", "prediction")
    )


def train_with_custom_settings(
    spark: SparkSession,
    data_dir: Location,
    settings: Mapping[str, Any] = ROBUST_SETTINGS,
) -> DataFrame:
    """Fit with custom `BoostingSettings` and return validation predictions with the loss name and fitted tree count."""
    boosting_settings = BoostingSettings.from_mapping(settings)
    train_df, val_df = train_and_val(spark, data_dir)
    model = fit_boosted_trees(train_df, boosting_settings)
    n_trees = F.lit(model.n_trees).cast("bigint").alias("n_trees")
    return model.score(val_df).select(
        *EXAMPLE_COLUMNS,
        "prediction",
        F.lit(boosting_settings.loss).alias("loss"),
        n_trees
    )


def exact_boosted_stumps(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Fit 50 boosted decision stumps with exact split thresholds, and return one row per stump.

    Prices are cast to single precision so that floating-point summation order cannot shift a threshold.
    """
    train_df = Warehouse(spark, data_dir).examples(TRAIN_VAL["train"])
    model = fit_stumps(
        train_df.withColumn("item_price", F.col("item_price").cast("float")),
        MODEL_INPUTS,
    )
    return create_result_dataframe(
        spark,
        [(round_no, *stump) for round_no, stump in enumerate(model.stumps, 1)],
        "round_no bigint, input_no bigint, threshold double, left_step double, right_step double, train_mse double",
    )


def shop_item_factors(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Fit a size factor per shop and a demand factor per item, whose product forecasts any shop-item pair."""
    return fit_factors(Warehouse(spark, data_dir).counts(HISTORY))
