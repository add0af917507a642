"""Jobs that generate or evaluate forecasts for the target grid."""

import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast import files
from tillcast.files import Location
from tillcast.functions.columns import compute_once
from tillcast.functions.dates import parse_date_or_timestamp
from tillcast.functions.numbers import clip, rmse
from tillcast.models.fitting import fit_boosted_trees
from tillcast.models.forecaster import Forecaster
from tillcast.models.selection import evaluate_hold_out, run_trials
from tillcast.models.settings import STANDARD_SETTINGS, BoostingSettings
from tillcast.models.unseen_months import forecast_from_history
from tillcast.operators.baselines import last_value_forecast
from tillcast.operators.catalog import Catalog
from tillcast.operators.evaluation import SUBMISSION_CHECKS, build_submission_report
from tillcast.operators.grid import build_future_features, join_to_grid
from tillcast.periods import Period
from tillcast.plans.stages import Report, load_examples
from tillcast.schema import COUNT_COL
from tillcast.scratch import materialize
from tillcast.sources.readers import SALES_FILE, read_grid, read_sales, read_submission
from tillcast.sources.writers import write_submission, write_table

log = logging.getLogger(__name__)

# Output paths, relative to each job's output folder.
SUBMISSION = "submission"
METRICS = "metrics.json"
QUARANTINE = "set_aside"
MODEL = "model"

HUNDRED_TREE_SETTINGS = BoostingSettings(n_estimators=100)


class InvalidSubmission(ValueError):
    """Raised when a submission does not have exactly one value for each grid row."""


def submit_last_values(
    spark: SparkSession,
    source_folder: Location,
    output_folder: Location,
    month: Period,
    multiline: bool = False,
) -> Report:
    """Write the last-value forecast from `month` as a submission and quarantine rows with unparseable dates.

    The sales files are parsed once, keeping only the rows that either output needs.
    """
    sale_time = F.col("sale_time")
    filtered_sales = materialize(
        read_sales(spark, files.join(source_folder, SALES_FILE), multiline)
        .withColumn("sale_time", compute_once(parse_date_or_timestamp("sale_date")))
        .where(sale_time.isNull() | month.contains(sale_time))
    )
    forecast = last_value_forecast(
        filtered_sales, read_grid(spark, source_folder), month
    )
    quarantined_df = filtered_sales.where(sale_time.isNull()).drop("sale_time")
    report = {
        "n_rows": write_submission(forecast, files.join(output_folder, SUBMISSION)),
        "n_set_aside": write_table(
            quarantined_df, files.join(output_folder, QUARANTINE)
        ),
    }
    log.info("last-value submission: %s", report)
    return report


def fit_and_submit(
    spark: SparkSession,
    train_folder: Location,
    val_folder: Location,
    grid_folder: Location,
    output_folder: Location,
    settings: BoostingSettings = HUNDRED_TREE_SETTINGS,
) -> tuple[DataFrame, Report]:
    """Fit on the training set, then write the clipped validation predictions as a submission, with metrics.

    Returns the grid with its counts and predictions, and the metrics. A pair that fans out in the catalog join
    has multiple rows in the result; these are averaged for the submission, which lists each ID once.
    """
    train, n_train_quarantined = load_examples(
        spark, train_folder, files.join(output_folder, QUARANTINE, "train")
    )
    val, n_val_quarantined = load_examples(
        spark, val_folder, files.join(output_folder, QUARANTINE, "val")
    )
    scored = fit_boosted_trees(train, settings).score(val, clipped=True)
    predictions = materialize(
        join_to_grid(read_grid(spark, grid_folder), scored, COUNT_COL, "prediction")
    )
    per_id = predictions.groupBy("grid_id").agg(F.avg("prediction").alias("prediction"))
    write_submission(per_id, files.join(output_folder, SUBMISSION))
    [val_rmse] = predictions.agg(rmse(COUNT_COL, "prediction")).first()
    metrics = {
        "rmse": val_rmse,
        "n_set_aside": {"train": n_train_quarantined, "val": n_val_quarantined},
    }
    files.write_json(spark, files.join(output_folder, METRICS), metrics)
    return predictions, metrics


def submit_from_history(
    counts: DataFrame,
    grid: DataFrame,
    output_folder: Location,
    history: Period,
    settings: BoostingSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Run `forecast_from_history`, and write its hold-out RMSE and its submission for the next month."""
    predictions = materialize(forecast_from_history(counts, grid, history, settings))
    metrics = predictions.agg(
        rmse(COUNT_COL, "val_prediction").alias("rmse"),
        rmse(COUNT_COL, F.lit(0.0)).alias("zero_rmse"),
    )
    files.write_json(
        grid.sparkSession, files.join(output_folder, METRICS), metrics.first().asDict()
    )
    write_submission(predictions, files.join(output_folder, SUBMISSION), "forecast")
    return predictions


def prepare_test_folder(
    grid: DataFrame,
    sales: DataFrame,
    catalog: Catalog,
    prepared_folder: Location,
    month: Period,
) -> DataFrame:
    """Build features for every grid row in a future month and write them to 'test' under `prepared_folder`."""
    features = materialize(build_future_features(grid, sales, catalog, month))
    write_table(features, files.join(prepared_folder, "test"))
    return features


def score_and_store(
    spark: SparkSession,
    model_location: Location,
    examples: DataFrame,
    output_folder: Location,
) -> DataFrame:
    """Score examples with a saved model and write them to Parquet with `prediction` and `clipped_prediction`."""
    scored = (
        Forecaster.load(spark, model_location)
        .score(examples)
        .withColumn("clipped_prediction", clip("prediction"))
    )
    write_table(scored, output_folder, "parquet")
    return spark.read.schema(scored.schema).parquet(str(output_folder))


def tune_hyperparameters(
    train: DataFrame,
    val: DataFrame,
    test: DataFrame,
    candidates: Sequence[BoostingSettings],
    output_folder: Location,
) -> list[Report]:
    """Record every candidate's validation error, best first, and save the best model.

    Only the best model is evaluated on the test set, so model selection does not bias its `test_rmse`.
    """
    spark = train.sparkSession
    trials = run_trials(train, val, candidates)
    best = trials[0]
    records = [
        {
            "settings": asdict(trial.settings),
            "base_val_rmse": trial.validation.base_rmse,
            "val_rmse": trial.validation.rmse,
            "is_best": trial is best,
            "test_rmse": (
                evaluate_hold_out(best.model, test, clipped=True).rmse
                if trial is best
                else None
            ),
        }
        for trial in trials
    ]
    best.model.save(spark, files.join(output_folder, MODEL))
    metrics = {"model_id": best.model.model_id, "candidates": records}
    files.write_json(spark, files.join(output_folder, METRICS), metrics)
    return records


def score_submission(
    spark: SparkSession,
    submission_location: Location,
    actuals: DataFrame,
    metrics_file: Location,
) -> Report:
    """Validate a submission against the grid's `actuals` and write its MSE and RMSE as JSON."""
    report = build_submission_report(
        read_submission(spark, submission_location), actuals
    ).first()
    if not report.n_rows:
        raise ValueError("the grid is empty, so there is nothing to score")
    if failed_checks := {
        check: report[check] for check in SUBMISSION_CHECKS if report[check]
    }:
        raise InvalidSubmission(
            f"{submission_location} does not match the grid: {failed_checks}"
        )
    metrics = {name: report[name] for name in ("n_rows", "mse", "rmse")}
    files.write_json(spark, metrics_file, metrics)
    return metrics
