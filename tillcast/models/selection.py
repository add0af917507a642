"""Hyperparameter tuning and backtesting on held-out months."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import rmse
from tillcast.models.boosting import TrainingSet
from tillcast.models.examples import LABEL_COL
from tillcast.models.fitting import (
    fit_expanding_windows,
    fit_boosted_trees,
    truncate_model,
)
from tillcast.models.forecaster import Forecaster
from tillcast.models.settings import STANDARD_SETTINGS, BoostingSettings
from tillcast.parallel import run_concurrently
from tillcast.schema import MONTH_COL
from tillcast.sources.results import create_result_dataframe


@dataclass(frozen=True)
class HoldOutError:
    """RMSE on `n_rows` examples for a model and its training-mean baseline. Both are None if there are no rows."""

    n_rows: int
    base_rmse: float | None
    rmse: float | None


@dataclass(frozen=True)
class Trial:
    """One candidate's hyperparameters, fitted model and validation error."""

    settings: BoostingSettings
    model: Forecaster
    validation: HoldOutError


def evaluate_hold_out(
    model: Forecaster, examples: DataFrame, clipped: bool = False
) -> HoldOutError:
    """Compute the model and baseline RMSE in a single pass over the examples."""
    metrics = (
        F.count("*"),
        rmse(LABEL_COL, F.lit(model.mean_label)),
        rmse(LABEL_COL, "prediction"),
    )
    return HoldOutError(*model.score(examples, clipped=clipped).agg(*metrics).first())


def run_trials(
    train_df: DataFrame, val_df: DataFrame, candidates: Sequence[BoostingSettings]
) -> list[Trial]:
    """Fit the candidates and rank them by clipped validation RMSE, breaking ties in favor of the smaller model.

    Candidates that differ only in `n_estimators` share a single fit with the largest value, truncated for each.
    """
    if val_df.isEmpty():
        raise ValueError("there are no validation examples to compare the settings on")
    train_sets = {
        n_bins: TrainingSet.of(train_df, n_bins)
        for n_bins in {settings.max_bins for settings in candidates}
    }
    candidate_groups = defaultdict(list)
    for settings in candidates:
        candidate_groups[replace(settings, n_estimators=1)].append(settings)

    def evaluate_group(group: list[BoostingSettings]) -> list[Trial]:
        largest = max(group, key=lambda settings: settings.n_estimators)
        full_model = fit_boosted_trees(train_sets[largest.max_bins], largest)
        models = {
            settings: truncate_model(full_model, settings.n_estimators)
            for settings in group
        }
        return [
            Trial(settings, model, evaluate_hold_out(model, val_df, clipped=True))
            for settings, model in models.items()
        ]

    trials = chain.from_iterable(
        run_concurrently(
            train_df.sparkSession, evaluate_group, candidate_groups.values()
        )
    )
    return sorted(
        trials,
        key=lambda t: (
            t.validation.rmse,
            t.settings.n_estimators,
            t.settings.max_depth,
        ),
    )


def backtest_rolling_origin(
    examples: DataFrame,
    months: Sequence[int],
    settings: BoostingSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """For each month index, fit a model on all earlier examples and report its unclipped RMSE on that month."""
    models = fit_expanding_windows(examples, months, settings)

    def evaluate_month(month: int) -> tuple:
        model = models[month]
        metrics = evaluate_hold_out(model, examples.where(F.col(MONTH_COL) == month))
        return month, model.n_train, metrics.n_rows, metrics.base_rmse, metrics.rmse

    spark = examples.sparkSession
    schema = f"{MONTH_COL} bigint, n_train bigint, n_val bigint, base_rmse double, rmse double"
    return create_result_dataframe(
        spark, run_concurrently(spark, evaluate_month, months), schema
    )
