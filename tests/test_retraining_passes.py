"""Check that retraining avoids redundant scans and copies of its inputs."""

import pytest

from tillcast.models.settings import BoostingSettings
from tillcast.operators.monthly import monthly_features
from tillcast.operators.sales import filter_valid_sales
from tillcast.plans import model_store, stages
from tillcast.sources.writers import write_table


@pytest.fixture
def prepared(raw, catalog, tmp_path):
    write_table(
        monthly_features(filter_valid_sales(raw), catalog),
        tmp_path / "prepared",
        "parquet",
    )
    return tmp_path / "prepared"


def test_parquet_features_are_read_without_copying(spark, prepared, tmp_path):
    examples_df, _ = stages.load_examples(spark, prepared, tmp_path / "set_aside")
    assert {str(prepared) in file for file in examples_df.inputFiles()} == {True}


def test_candidate_and_live_models_are_evaluated_in_one_pass(
    spark, prepared, source_folder, tmp_path, monkeypatch
):
    calls, grid_metrics = [], model_store.grid_metrics
    monkeypatch.setattr(
        model_store,
        "grid_metrics",
        lambda *args: calls.append(1) or grid_metrics(*args),
    )
    store = model_store.ModelStore(spark, tmp_path / "store")
    candidate_settings = (
        BoostingSettings(n_estimators=1, learning_rate=rate) for rate in (0.1, 1.0)
    )
    first, second = (
        store.retrain(prepared, prepared, source_folder, settings)
        for settings in candidate_settings
    )
    assert len(calls) == 2 and first["rival_rmse"] is None
    assert second["rival_rmse"] == pytest.approx(first["rmse"])
    assert second["rmse"] < first["rmse"] and second["live_version"] == 2
