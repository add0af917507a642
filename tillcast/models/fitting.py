"""Training functions for tree ensembles. Examples are scanned several times, so persist them if costly to compute."""

from collections.abc import Iterable
from dataclasses import asdict, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.columns import unique_column_name
from tillcast.models.boosting import TrainingSet, fit_ensembles
from tillcast.models.examples import (
    LABEL_COL,
    WEIGHT_COL,
    get_input_names,
    get_sample_weight,
    weighted_mean,
)
from tillcast.models.forecaster import Forecaster
from tillcast.models.forest import Forest
from tillcast.models.settings import STANDARD_SETTINGS, BoostingSettings
from tillcast.schema import MONTH_COL


def fit_boosted_trees(
    examples: DataFrame | TrainingSet, settings: BoostingSettings = STANDARD_SETTINGS
) -> Forecaster:
    """Fit gradient-boosted regression trees. Raises an error if there are no examples.

    Pass a `TrainingSet` to reuse the binned examples across several fits.
    """
    train_set = (
        examples
        if isinstance(examples, TrainingSet)
        else TrainingSet.of(examples, settings.max_bins)
    )
    [ensemble], [n_train] = (
        fit_ensembles(train_set, settings).values(),
        train_set.n_examples.values(),
    )
    return Forecaster(
        ensemble,
        train_set.inputs,
        asdict(settings),
        len(ensemble.trees),
        n_train,
        train_set.mean_label,
    )


def fit_expanding_windows(
    examples: DataFrame,
    months: Iterable[int],
    settings: BoostingSettings = STANDARD_SETTINGS,
) -> dict[int, Forecaster]:
    """Fit one model per month index, equivalent to calling `fit_boosted_trees` on all earlier examples.

    The examples are counted and read once for all months. Each model has its own bins and trees.
    """
    if not (cutoffs := sorted(set(months))):
        return {}
    fold_col = unique_column_name(examples, "fold")
    first_fold = F.coalesce(
        *(
            F.when(F.col(MONTH_COL) < cutoff, fold)
            for fold, cutoff in enumerate(cutoffs)
        )
    )
    train_df = examples.where(F.col(MONTH_COL) < cutoffs[-1]).withColumn(
        fold_col, first_fold
    )
    train_set = TrainingSet.of(train_df, settings.max_bins, fold_col, len(cutoffs))
    ensembles = fit_ensembles(train_set, settings)
    if len(ensembles) < len(cutoffs):
        raise ValueError(
            "there are no examples to fit a model on besides those held out"
        )

    def build_model(fold: int) -> Forecaster:
        ensemble = ensembles[fold]
        n_train = train_set.n_examples[fold]
        mean_label = train_set.label_sums[fold] / n_train
        return Forecaster(
            ensemble,
            train_set.inputs,
            asdict(settings),
            len(ensemble.trees),
            n_train,
            mean_label,
        )

    return {cutoff: build_model(fold) for fold, cutoff in enumerate(cutoffs)}


def truncate_model(model: Forecaster, n_trees: int) -> Forecaster:
    """Return a boosted model limited to its first `n_trees` trees, as if training had stopped there."""
    ensemble = replace(model.ensemble, trees=model.ensemble.trees[:n_trees])
    settings = model.settings | {"n_estimators": n_trees}
    return Forecaster(
        ensemble,
        model.inputs,
        settings,
        len(ensemble.trees),
        model.n_train,
        model.mean_label,
    )


def fit_random_forest(
    examples: DataFrame, n_trees: int = 100, max_depth: int = 5, seed: int = 42
) -> Forecaster:
    """Fit a random forest. Predictions are averages of training labels, so they stay within the label range."""
    inputs = get_input_names(examples)
    weighted_df = examples.withColumn(WEIGHT_COL, get_sample_weight(examples))
    n_rows, n_train, mean_label = weighted_df.agg(
        F.count("*"), F.sum(WEIGHT_COL), weighted_mean(F.col(LABEL_COL))
    ).first()
    settings = {
        "numTrees": n_trees,
        "maxDepth": max_depth,
        "seed": seed,
        "featureSubsetStrategy": "0.5",
    }
    forest = Forest.fit(
        examples, inputs, n_rows, STANDARD_SETTINGS.max_bins, **settings
    )
    return Forecaster(forest, inputs, settings, n_trees, n_train, mean_label)
