"""Tests for the model queries with full settings on the standard tables, evaluated on held-out months."""

import json
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from tests import exhaustive
from tests.comparing import run_sql
from tests.shop import read_csv_parts
from tillcast.models.binning import compute_bin_edges
from tillcast.models.forecaster import Forecaster
from tillcast.models.settings import STANDARD_SETTINGS
from tillcast.queries import models, get_query_sql, steps, with_shared_views

VALIDATION_SCORERS = (
    steps.clipped_validation_scores,
    models.random_forest_forecast,
    models.per_shop_models,
    models.train_with_custom_settings,
)
WRITER_QUERIES = (
    models.tune_model_settings,
    models.score_with_saved_model,
    models.score_test_grid,
    models.grid_forecast_from_history,
)
OTHER_QUERIES = (
    models.rolling_origin_evaluation,
    models.boosting_loss_curve,
    models.feature_importance,
    models.explain_predictions,
    models.model_against_baselines,
    steps.fitted_model_summary,
    steps.reloaded_model_scores,
)


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return {query: tmp_path_factory.mktemp(query.__name__) for query in WRITER_QUERIES}


@pytest.fixture(scope="module")
def rows_from(spark, medium_tables, output):
    """Run the queries concurrently, since job scheduling dominates training time on small data."""
    args_by_query = {
        query: [output[query]] if query in output else []
        for query in WRITER_QUERIES + VALIDATION_SCORERS + OTHER_QUERIES
    }
    with ThreadPoolExecutor(4) as pool:
        futures = {
            query: pool.submit(query, spark, medium_tables, *args)
            for query, args in args_by_query.items()
        }
        yield lambda query: futures[query].result().toPandas()


@pytest.fixture(scope="module")
def examples(medium_tables):
    sql = "SELECT * FROM features WHERE split <> 'outside' AND item_price IS NOT NULL"
    return dict(
        list(
            run_sql(with_shared_views(sql), medium_tables).to_pandas().groupby("split")
        )
    )


@pytest.fixture(scope="module")
def base_rmse(examples):
    return rmse(examples["val"].item_cnt_month, examples["train"].item_cnt_month.mean())


def rmse(actual, predicted):
    return float(np.sqrt(np.mean((actual - predicted) ** 2)))


def read_submission_values(submission_dir):
    return [float(value) for _, value in read_csv_parts(submission_dir)[1]]


@pytest.mark.parametrize("query", VALIDATION_SCORERS)
def test_validation_rmse_beats_mean_baseline(rows_from, examples, base_rmse, query):
    scored = rows_from(query)
    assert len(scored) == len(examples["val"]) and scored.prediction.notna().all()
    assert rmse(scored.item_cnt_month, scored.prediction) < 0.9 * base_rmse


def test_saved_model_reproduces_all_predictions(rows_from, examples):
    scored = rows_from(models.score_with_saved_model)
    assert len(scored) == len(examples["train"]) + len(examples["val"])
    assert scored.prediction.equals(scored.prediction_before_save)
    assert scored.clipped_prediction.equals(scored.prediction.clip(0, 20))


def test_reloaded_model_matches_original_and_independent_fit(rows_from):
    reloaded = rows_from(steps.reloaded_model_scores)
    assert reloaded.prediction.equals(reloaded.prediction_before_save)
    clipped = rows_from(steps.clipped_validation_scores).prediction
    assert sorted(reloaded.prediction.clip(0, 20)) == pytest.approx(sorted(clipped))


def test_standard_model_fits_training_data(rows_from, examples):
    [summary] = rows_from(steps.fitted_model_summary).itertuples()
    assert (summary.n_trees, summary.n_train) == (50, len(examples["train"]))
    assert summary.rmse < 0.8 * summary.base_rmse


def test_loss_curve_decreases(rows_from, base_rmse):
    curve = rows_from(models.boosting_loss_curve)
    assert (
        curve.n_trees.tolist() == list(range(1, 51))
        and curve.train_mse.is_monotonic_decreasing
    )
    assert curve.index[curve.is_best].tolist() == [curve.val_mse.idxmin()]
    # With a learning rate of 0.1, one tree reduces the MSE by at most 19%.
    assert curve.train_mse[0] >= 0.81 * curve.base_train_mse[0]
    last_round = curve.iloc[-1]
    assert last_round.base_val_mse == pytest.approx(base_rmse**2)
    assert (
        last_round.train_mse < 0.8 * last_round.base_train_mse
        and last_round.val_mse < 0.8 * last_round.base_val_mse
    )


def test_price_has_highest_feature_importance(rows_from, examples):
    ranked = rows_from(models.feature_importance).sort_values("importance_rank")
    assert len(ranked) == 7 and ranked.feature.iloc[0] == "item_price"
    assert ranked.importance.sum() == pytest.approx(1) and set(ranked.n_train) == {
        len(examples["train"])
    }


def test_contributions_sum_to_prediction_and_price_contributes_most(
    rows_from, examples
):
    explanations = rows_from(models.explain_predictions)
    contributions = np.stack(explanations.contributions)
    assert (
        contributions.shape == (len(examples["val"]), 7)
        and abs(contributions).mean(axis=0).argmax() == 6
    )
    np.testing.assert_allclose(
        explanations.base_value, examples["train"].item_cnt_month.mean()
    )
    np.testing.assert_allclose(
        explanations.base_value + contributions.sum(axis=1), explanations.prediction
    )


def test_robust_settings_trigger_early_stopping(rows_from):
    [n_trees] = set(rows_from(models.train_with_custom_settings).n_trees)
    assert 12 < n_trees < models.ROBUST_SETTINGS["n_estimators"]


def test_standard_settings_bin_each_shop_and_category_separately(
    spark, medium_tables, examples
):
    feature_names, (train_df, _) = [
        "shop_id",
        "item_category_id",
    ], models.train_and_val(spark, medium_tables)
    for name, edges in zip(
        feature_names,
        compute_bin_edges(train_df, feature_names, STANDARD_SETTINGS.max_bins)
        .first()
        .edges,
        strict=True,
    ):
        values = examples["train"][name].unique()
        assert len(set(np.searchsorted(edges, values, "right"))) == len(values)


def test_tuning_tests_and_saves_only_best_model(spark, rows_from, output):
    trials = rows_from(models.tune_model_settings)
    output_dir = output[models.tune_model_settings]
    [best] = trials[trials.is_best].itertuples()
    assert best.val_rmse == trials.val_rmse.min() < 0.9 * best.base_val_rmse
    assert trials.test_rmse.notna().equals(trials.is_best)
    saved_model = Forecaster.load(spark, output_dir / "model")
    assert (saved_model.n_trees, saved_model.settings["max_depth"]) == (
        best.n_trees,
        best.max_depth,
    )
    assert (
        len(json.loads((output_dir / "metrics.json").read_text())["candidates"])
        == len(trials)
        == 4
    )


def test_rolling_origin_rmse_beats_baseline_in_each_month(rows_from):
    folds = rows_from(models.rolling_origin_evaluation)
    assert folds.date_block_num.tolist() == [32, 33, 34]
    assert (folds.n_train + folds.n_val).tolist()[:-1] == folds.n_train.tolist()[1:]
    assert (folds.rmse < 0.9 * folds.base_rmse).all()


def test_future_month_scoring_uses_latest_features_per_item(
    rows_from, output, medium_tables
):
    scored = rows_from(models.score_test_grid).sort_values("grid_id")
    sql = """
        SELECT grid_id, CASE WHEN shop_id IS NOT NULL THEN price END AS price FROM forecast_grid LEFT JOIN (
            SELECT item_id, avg(item_price) AS price FROM features WHERE date_block_num < 35 AND item_price IS NOT NULL
            GROUP BY item_id, date_block_num QUALIFY date_block_num = max(date_block_num) OVER (PARTITION BY item_id)
        ) USING (item_id)
    """
    expected = run_sql(with_shared_views(sql), medium_tables).sort_by("grid_id")
    np.testing.assert_allclose(scored.item_price, expected["price"].to_numpy())
    assert (
        scored.prediction.between(0, 20).all()
        and (scored.prediction[scored.item_price.isna()] == 0).all()
    )
    median = scored.item_price.median()
    assert (
        scored.prediction[scored.item_price < median].mean()
        > scored.prediction[scored.item_price > median].mean()
    )
    assert (
        read_submission_values(output[models.score_test_grid])
        == scored.prediction.tolist()
    )


def test_history_model_beats_zero_baseline(rows_from, output):
    forecasts = rows_from(models.grid_forecast_from_history).sort_values("grid_id")
    val_rmse = rmse(forecasts.item_cnt_month, forecasts.val_prediction)
    output_dir = output[models.grid_forecast_from_history]
    assert val_rmse < rmse(forecasts.item_cnt_month, 0)
    assert json.loads((output_dir / "metrics.json").read_text())[
        "rmse"
    ] == pytest.approx(val_rmse)
    assert (
        read_submission_values(output_dir / "submission") == forecasts.forecast.tolist()
    )


def test_model_is_ranked_against_baselines_on_same_grid(rows_from, medium_tables):
    ranked = rows_from(models.model_against_baselines).set_index("method")
    backtest = (
        run_sql(get_query_sql("baseline_backtest"), medium_tables)
        .to_pandas()
        .query("date_block_num == 34")
    )
    assert ranked.rmse[backtest.method].tolist() == pytest.approx(
        backtest.rmse.tolist()
    )
    assert set(ranked.index) == {*backtest.method, "smoothed", "boosted_trees"}
    assert (
        set(ranked.n_rows) == set(backtest.n_rows)
        and ranked.rmse.is_monotonic_increasing
    )


def test_fifty_stumps_match_exhaustive_search(spark, small_tables):
    sql = "SELECT * FROM features WHERE split = 'train' AND item_price IS NOT NULL"
    train = (
        run_sql(with_shared_views(sql), small_tables)
        .to_pandas()
        .astype({"item_price": "float32"})
    )
    features = train[list(models.MODEL_INPUTS)].to_numpy(float)
    labels = train.item_cnt_month.to_numpy()
    actual = (
        models.exact_boosted_stumps(spark, small_tables)
        .toPandas()
        .set_index("round_no")
    )
    assert actual.index.tolist() == list(range(1, 51))
    np.testing.assert_allclose(
        actual, exhaustive.stumps(features, labels, n_stumps=50, rate=0.1), rtol=1e-9
    )
