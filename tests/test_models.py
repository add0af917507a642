"""Tests for distributed model training on small synthetic datasets, mostly compared with an exhaustive search."""

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests import exhaustive
from tests.shop import collect_sorted_rows, stop, table
from tillcast import files, schema
from tillcast.models import binning, blocks, diagnostics
from tillcast.models.boosting import TrainingSet
from tillcast.models.ensemble import input_array, to_bins
from tillcast.models.examples import (
    LABEL_COL,
    WEIGHT_COL,
    assemble_features,
    to_examples,
    get_incomplete_rows,
)
from tillcast.models.explanations import explain
from tillcast.models.factors import fit_factors
from tillcast.models.fitting import fit_boosted_trees, fit_random_forest
from tillcast.models.forecaster import Forecaster
from tillcast.models.per_shop import fit_per_shop
from tillcast.models.selection import backtest_rolling_origin, run_trials
from tillcast.models.settings import BoostingSettings
from tillcast.models.stumps import fit_stumps
from tillcast.models.unseen_months import forecast_from_history, build_lagged_examples
from tillcast.operators import joins
from tillcast.periods import Period
from tillcast.schema import MONTH_COL

FEATURE_COLUMNS = ["shop_id", "item_id", MONTH_COL, "item_price"]
COUNTS_SCHEMA = {
    "shop_id": "bigint",
    "item_id": "bigint",
    MONTH_COL: "bigint",
    LABEL_COL: "double",
}
SMALL_MODEL_SETTINGS = BoostingSettings(n_estimators=3, max_depth=2, learning_rate=0.5)


@pytest.fixture(scope="module")
def frame():
    """Generate data with low-cardinality features, so each value gets its own bin and binned splits are exact."""
    rng, n = np.random.default_rng(11), 400
    pdf = pd.DataFrame(
        {
            "shop_id": rng.choice([-1, 0, 2**40], n, p=[0.2, 0.6, 0.2]),
            "item_id": 2**33 + rng.integers(0, 6, n),
            MONTH_COL: rng.integers(1, 7, n),
            "item_price": rng.choice([-2.0, 0.0, 0.99, 9.99, 250.0], n),
        }
    )
    demand = (
        4
        + 9 * (pdf.item_price < 5)
        + 3 * (pdf.item_id % 8 > 2) * (pdf.shop_id == 0)
        + pdf[MONTH_COL] / 3
    )
    return pdf.assign(**{LABEL_COL: (demand + rng.normal(size=n)).round().clip(1, 20)})


@pytest.fixture(scope="module")
def examples(spark, frame):
    return table(
        spark,
        {name: schema.FEATURES_SCHEMA[name] for name in frame.columns},
        frame.itertuples(index=False),
    )


@pytest.fixture(scope="module")
def training(examples):
    return TrainingSet.of(examples)


@pytest.fixture(scope="module")
def model(training):
    return fit_boosted_trees(training, SMALL_MODEL_SETTINGS)


def scores(fitted, df):
    return np.array([row.prediction for row in fitted.score(df).collect()])


def to_features_and_labels(frame):
    return frame[FEATURE_COLUMNS].to_numpy(float), frame[LABEL_COL].to_numpy()


def test_all_columns_except_names_and_label_are_features(spark):
    input_schema = {
        "a": "bigint",
        LABEL_COL: "double",
        "my_name_length": "bigint",
        "item_name": "string",
        "pack.size": "string",
    }
    features_df = table(
        spark,
        input_schema,
        [(1, 2, None, None, "6"), (None, 2, 1, "x", "6"), (1, math.nan, 1, "x", "6")],
    )
    assert collect_sorted_rows(assemble_features(to_examples(features_df))) == [
        ([1, 6], 2)
    ]
    assert get_incomplete_rows(features_df).count() == 2


def test_boosting_starts_from_mean_and_applies_learning_rate(model, examples, frame):
    features, labels = to_features_and_labels(frame)
    assert (model.n_train, model.mean_label) == (
        len(frame),
        pytest.approx(labels.mean()),
    )
    assert scores(model, examples) == pytest.approx(
        exhaustive.boosted(features, labels, labels.mean(), [0.5] * 3, depth=2)
    )


def test_noop_settings_do_not_change_predictions(model, training, examples):
    noop_settings = replace(
        SMALL_MODEL_SETTINGS,
        tol=1e-3,
        alpha=0.5,
        validation_fraction=0.4,
        criterion="mse",
        random_state=None,
    )
    assert (
        scores(fit_boosted_trees(training, noop_settings), examples).tolist()
        == scores(model, examples).tolist()
    )


def test_fit_is_independent_of_row_order_and_partitioning(spark):
    df = spark.range(3000).selectExpr(
        "sin(id) AS x",
        "id % 97 AS y",
        f"round(8 * sin(id) + id % 97 / 9) AS {LABEL_COL}",
    )
    shuffled_df = df.repartition(5).sortWithinPartitions("x")
    settings = replace(SMALL_MODEL_SETTINGS, max_bins=8)
    first, second = (
        fit_boosted_trees(train_df, settings) for train_df in (df, shuffled_df)
    )
    assert scores(first, df).tolist() == scores(second, df).tolist()


def test_to_bins_matches_bucketizer_and_skew_does_not_collapse_bins(spark):
    df = spark.range(2000).selectExpr("if(id < 1900, 0d, id / 7) AS x")
    bucketized_df = binning.fit_bucketizer(df, ["x"], 10).transform(
        binning.with_values(df, ["x"])
    )
    values, expected = (
        bucketized_df.select(input_array(["x"]), F.col("_bin_0") - 1).toArrow().columns
    )
    [actual] = to_bins(
        values.combine_chunks(), binning.compute_bin_edges(df, ["x"], 10).first().edges
    )
    assert actual.tolist() == expected.to_pylist()
    assert 7 <= len(set(actual)) <= 10


def test_low_cardinality_feature_gets_one_bin_per_value(spark):
    df = spark.range(5000).selectExpr("least(id, 9) AS x")
    [edges] = binning.compute_bin_edges(df, ["x"], 10).first().edges
    assert np.searchsorted(edges, range(10), "right").tolist() == list(range(10))


def test_model_fit_on_single_example_predicts_its_label(examples):
    single_row_df = examples.limit(1)
    assert scores(
        fit_boosted_trees(single_row_df, SMALL_MODEL_SETTINGS), single_row_df
    ).tolist() == [single_row_df.first()[LABEL_COL]]


@pytest.mark.parametrize(
    "fit", [fit_boosted_trees, fit_per_shop, lambda df: fit_stumps(df, FEATURE_COLUMNS)]
)
def test_fit_raises_on_empty_training_data(examples, fit):
    with pytest.raises(ValueError, match="no examples"):
        fit(examples.where("item_price > 1e9"))


def test_loaded_model_reproduces_predictions_in_any_column_order(
    spark, training, model, examples, tmp_path
):
    for fitted in (
        fit_boosted_trees(
            training, replace(SMALL_MODEL_SETTINGS, loss="huber", n_estimators=1)
        ),
        model,
    ):
        fitted.save(spark, tmp_path)
        loaded = Forecaster.load(spark, tmp_path)
        assert loaded.card() == fitted.card()
        assert (
            scores(loaded, examples.select(FEATURE_COLUMNS[::-1])).tolist()
            == scores(fitted, examples).tolist()
        )


def test_interrupted_save_leaves_previous_model_loadable(
    spark, model, examples, tmp_path, monkeypatch
):
    model.save(spark, tmp_path)
    forest = fit_random_forest(examples, n_trees=2, max_depth=1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_json", stop)
        forest.save(spark, tmp_path)
    assert (
        scores(Forecaster.load(spark, tmp_path), examples).tolist()
        == scores(model, examples).tolist()
    )
    forest.save(spark, tmp_path)
    assert (
        scores(Forecaster.load(spark, tmp_path), examples).tolist()
        == scores(forest, examples).tolist()
    )


def test_save_does_not_overwrite_non_model_directory(spark, model, tmp_path):
    (tmp_path / "card.json").write_text('{"suit": "hearts"}')
    with pytest.raises(FileExistsError):
        model.save(spark, tmp_path)


def test_random_forest_samples_individual_rows_regardless_of_partitioning(spark):
    constant_feature_df = spark.range(400).selectExpr(
        "1 AS x", f"1d * (id % 2) AS {LABEL_COL}"
    )
    first, second = (
        fit_random_forest(df, n_trees=1, max_depth=1)
        for df in (constant_feature_df, constant_feature_df.repartition(3))
    )
    [score] = {
        *scores(first, constant_feature_df),
        *scores(second, constant_feature_df),
    }
    assert 0 < abs(score - 0.5) < 0.1


def test_score_raises_on_missing_features_unless_allowed(model, examples):
    with pytest.raises(ValueError, match="item_price"):
        model.score(examples.drop("item_price"))
    missing_price_df = examples.withColumn(
        "item_price", F.when(F.col(MONTH_COL) == 1, math.nan)
    )
    with pytest.raises(Exception, match="missing input"):
        model.score(missing_price_df).collect()
    assert set(
        collect_sorted_rows(
            model.score(missing_price_df, allow_missing=True), "prediction"
        )
    ) == {(None,)}


def test_loss_curve_matches_mse_of_staged_predictions(model, examples, frame):
    features, labels = to_features_and_labels(frame)
    staged_predictions = (
        exhaustive.boosted(features, labels, labels.mean(), [0.5] * n, depth=2)
        for n in (1, 2, 3)
    )
    expected = [
        np.mean((predictions - labels) ** 2) for predictions in staged_predictions
    ]
    curve = diagnostics.compute_loss_curve(
        model, examples, examples.limit(0)
    ).toPandas()
    assert curve.train_mse.tolist() == pytest.approx(expected)
    assert curve.base_train_mse.tolist() == pytest.approx([labels.var()] * 3)
    assert curve.val_mse.isna().all() and not curve.is_best.any()


def test_feature_importance_is_share_of_total_gain(spark):
    df = spark.range(80).selectExpr(
        "id % 2 AS a", "id div 2 % 2 AS b", "0 AS d", "0 AS c"
    )
    df = df.withColumn(LABEL_COL, F.expr("1d * a + 3 * b"))
    fitted = fit_boosted_trees(
        df, replace(SMALL_MODEL_SETTINGS, max_depth=1, learning_rate=1.0)
    )
    importance_df = diagnostics.compute_feature_importance(fitted, df)
    assert collect_sorted_rows(
        importance_df, "importance_rank", "feature", "importance"
    ) == [
        (1, "b", pytest.approx(0.9)),
        (2, "a", pytest.approx(0.1)),
        (3, "c", 0),
        (4, "d", 0),
    ]


def test_min_samples_leaf_matches_exhaustive_search_across_checkpoint(
    training, examples, frame
):
    features, labels = to_features_and_labels(frame)
    fitted = fit_boosted_trees(
        training, replace(SMALL_MODEL_SETTINGS, n_estimators=10, min_samples_leaf=45)
    )
    expected = exhaustive.boosted(
        features, labels, labels.mean(), [0.5] * 10, depth=2, min_leaf=45
    )
    assert scores(fitted, examples) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("loss", "share"), [("quantile", 0.9), ("absolute_error", 0.5)]
)
def test_quantile_losses_match_exhaustive_search(
    training, examples, frame, loss, share
):
    def quantile(values):
        return np.quantile(values, share, method="inverted_cdf")

    features, labels = to_features_and_labels(frame)
    expected = exhaustive.boosted(
        features,
        labels,
        quantile(labels),
        [0.5] * 3,
        2,
        lambda residuals: 1.0 * (residuals > 0),
        quantile,
    )
    assert scores(
        fit_boosted_trees(training, replace(SMALL_MODEL_SETTINGS, loss=loss)), examples
    ) == pytest.approx(expected)


@pytest.mark.parametrize("precision", [1e-6, 0.01])
def test_quantile_is_within_configured_precision(spark, precision):
    df = spark.range(1, 1001).selectExpr("0 AS x", f"sqrt(id) - 20 AS {LABEL_COL}")
    settings = replace(
        SMALL_MODEL_SETTINGS,
        n_estimators=1,
        loss="quantile",
        alpha=0.25,
        quantile_precision=precision,
    )
    expected = math.sqrt(250) - 20
    assert fit_boosted_trees(df, settings).ensemble.start == pytest.approx(
        expected, abs=precision * (1 + abs(expected))
    )


def test_huber_loss_is_robust_to_label_outliers(examples, frame):
    with_outliers_df = examples.union(
        examples.limit(8).withColumn(LABEL_COL, F.lit(5000.0))
    )
    fitted = fit_boosted_trees(
        with_outliers_df,
        replace(SMALL_MODEL_SETTINGS, loss="huber", subsample=0.7, max_features=3),
    )
    assert (
        np.abs(scores(fitted, examples) - frame[LABEL_COL]).mean()
        < frame[LABEL_COL].std() / 2
    )


def test_early_stopping_triggers_when_loss_plateaus(training):
    settings = replace(
        SMALL_MODEL_SETTINGS,
        n_estimators=50,
        learning_rate=1.0,
        n_iter_no_change=1,
        tol=0.5,
        validation_fraction=0.3,
    )
    assert 2 <= fit_boosted_trees(training, settings).n_trees <= 4


def test_shapley_values_match_exhaustive_computation(training, examples, frame):
    fitted = fit_boosted_trees(training, replace(SMALL_MODEL_SETTINGS, max_depth=4))
    explanations = explain(fitted, examples).toPandas()
    assert explanations.base_value[0] == pytest.approx(explanations.prediction.mean())
    assert (
        explanations.base_value + explanations.contributions.map(sum)
    ).tolist() == pytest.approx(explanations.prediction)
    bins = to_bins(
        pa.array(to_features_and_labels(frame)[0][:10].tolist()), fitted.ensemble.edges
    )
    for row, actual in zip(bins.T, explanations.contributions, strict=False):
        assert actual == pytest.approx(
            sum(exhaustive.shapley_values(tree, row) for tree in fitted.ensemble.trees)
        )


def test_pass_count_is_independent_of_shop_count(examples, monkeypatch):
    passes = []
    original_add_up = blocks.Residuals.add_up
    monkeypatch.setattr(
        blocks.Residuals,
        "add_up",
        lambda *args: passes.append(1) or original_add_up(*args),
    )
    many_shops_df = examples.withColumn(
        "shop_id", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(49)))
    )
    assert len(fit_per_shop(many_shops_df, SMALL_MODEL_SETTINGS).ensembles) == 50
    assert (
        len(passes)
        == 1 + SMALL_MODEL_SETTINGS.n_estimators * SMALL_MODEL_SETTINGS.max_depth
    )


def test_per_shop_fit_is_exact_when_shop_spans_partitions(examples, frame, monkeypatch):
    monkeypatch.setattr(joins, "_FEWEST_ROWS_PER_TASK", 10)
    monkeypatch.setattr(blocks, "_MOST_TASKS_TO_COLLECT_FROM", 2)
    largest_shop_df = TrainingSet.of(examples, by="shop_id").blocks.where("group = 0")
    assert largest_shop_df.select(F.spark_partition_id()).distinct().count() >= 3
    models = fit_per_shop(examples, SMALL_MODEL_SETTINGS)
    for _, shop_rows in models.score(examples).toPandas().groupby("shop_id"):
        features, labels = to_features_and_labels(shop_rows)
        expected = exhaustive.boosted(
            features, labels, labels.mean(), [0.5] * 3, depth=2
        )
        assert shop_rows.prediction.to_numpy() == pytest.approx(expected)
        assert set(shop_rows.n_train) == {len(shop_rows)}
    unseen_shop_df = models.score(examples.limit(1).withColumn("shop_id", F.lit(77)))
    assert collect_sorted_rows(unseen_shop_df, "n_train", "prediction") == [
        (0, pytest.approx(frame[LABEL_COL].mean()))
    ]


@pytest.mark.parametrize(("n_stumps", "examples_per_slice"), [(16, 1000), (4, 90)])
def test_stumps_match_exhaustive_search(examples, frame, n_stumps, examples_per_slice):
    feature_names = [*FEATURE_COLUMNS, "twin"]
    labels = frame[LABEL_COL].to_numpy()
    features = frame.assign(twin=frame.item_price * 2)[feature_names].to_numpy(float)
    collinear_df = examples.withColumn("twin", F.col("item_price") * 2)
    fitted = fit_stumps(collinear_df, feature_names, n_stumps, 0.4, examples_per_slice)
    np.testing.assert_allclose(
        fitted.stumps, exhaustive.stumps(features, labels, n_stumps, 0.4), rtol=1e-11
    )
    assert np.mean((scores(fitted, collinear_df) - labels) ** 2) == pytest.approx(
        fitted.stumps[-1].train_mse
    )


def test_truncated_candidate_matches_independent_fit(spark, model, examples, tmp_path):
    candidates = [
        SMALL_MODEL_SETTINGS,
        replace(SMALL_MODEL_SETTINGS, n_estimators=5),
        replace(SMALL_MODEL_SETTINGS, n_estimators=1, init="zero"),
    ]
    trials = run_trials(examples, examples, candidates)
    assert (
        [trial.model.n_trees for trial in trials]
        == [trial.settings.n_estimators for trial in trials]
        == [5, 3, 1]
    )
    trials[1].model.save(spark, tmp_path)
    assert scores(Forecaster.load(spark, tmp_path), examples) == pytest.approx(
        scores(model, examples), rel=1e-12
    )


def test_rolling_origin_backtest_trains_only_on_prior_months(examples, frame):
    folds = backtest_rolling_origin(examples, [3, 7], SMALL_MODEL_SETTINGS).collect()
    train_labels = frame[LABEL_COL][frame[MONTH_COL] < 3]
    val_labels = frame[LABEL_COL][frame[MONTH_COL] == 3]
    base_rmse = math.sqrt(((val_labels - train_labels.mean()) ** 2).mean())
    assert folds[0][:4] == (
        3,
        len(train_labels),
        len(val_labels),
        pytest.approx(base_rmse),
    )
    assert folds[1] == (7, len(frame), 0, None, None)


def test_factors_match_alternating_updates_in_pandas(examples, frame):
    factors = frame.assign(shop=1.0)
    for _ in range(3):
        for dimension, fixed_dimension in (("item", "shop"), ("shop", "item")):
            totals = factors.groupby(f"{dimension}_id")[
                [LABEL_COL, fixed_dimension]
            ].transform("sum")
            factors[dimension] = totals[LABEL_COL] / totals[fixed_dimension]
    expected = [
        (dimension, key, len(rows), pytest.approx(rows[dimension].iloc[0]))
        for dimension in ("item", "shop")
        for key, rows in factors.groupby(f"{dimension}_id")
    ]
    assert collect_sorted_rows(fit_factors(examples, n_sweeps=3)) == expected


def test_weighted_lag_examples_match_zero_filled_grid(spark):
    counts = {
        (1, 1, 1): 2.0,
        (1, 1, 2): 3.0,
        (1, 1, 6): 1.0,
        (1, 2, 4): 20.0,
        (9, 9, 4): 5.0,
    }
    pairs = [(1, 1), (1, 1), (1, 2), (2, 2), (None, 1)]
    expected = Counter(
        (*(counts.get((*pair, month - lag), 0.0) for lag in range(4)), month)
        for pair in pairs
        for month in range(4, 8)
    )
    grid_df = table(
        spark,
        schema.GRID_SCHEMA,
        [(grid_id, *pair) for grid_id, pair in enumerate(pairs)],
    )
    lagged_df = build_lagged_examples(
        table(spark, COUNTS_SCHEMA, [(*key, count) for key, count in counts.items()]),
        grid_df,
        range(4, 8),
    )
    assert lagged_df.columns[-1] == WEIGHT_COL
    assert {row[:-1]: row[-1] for row in collect_sorted_rows(lagged_df)} == expected


def test_held_out_labels_do_not_leak_into_predictions(spark, grid):
    def run_forecast(last_count):
        series = [
            *((1, 10, month, 2 + month % 3) for month in range(1, 9)),
            (1, 10, 9, last_count),
        ]
        history = Period.between("2013-01-01", "2013-10-01")
        forecast_df = forecast_from_history(
            table(spark, COUNTS_SCHEMA, series), grid, history, SMALL_MODEL_SETTINGS
        )
        return collect_sorted_rows(forecast_df, LABEL_COL, "val_prediction")

    *zero_sales_rows, (_, prediction) = run_forecast(last_count=1)
    assert prediction > 1
    assert run_forecast(last_count=20) == [*zero_sales_rows, (20, prediction)]
