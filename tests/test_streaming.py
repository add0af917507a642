"""Check that each streaming job matches its batch equivalent regardless of batching, arrival order and failures."""

import math
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import shop
from tests.shop import arrow_table, numbered, collect_sorted_rows, write_csv
from tillcast import files, schema
from tillcast.models.examples import LABEL_COL
from tillcast.models.fitting import fit_boosted_trees
from tillcast.models.settings import BoostingSettings
from tillcast.operators.monthly import monthly_features
from tillcast.operators.sales import assign_splits, filter_valid_sales
from tillcast.periods import LAST_FULL_MONTH, TRAIN_VAL
from tillcast.streaming.forecasts import (
    StreamingForecastEvaluator,
    StreamingLastValueForecast,
    StreamingModelScorer,
)
from tillcast.streaming.inbox import FileStreamSource
from tillcast.streaming.sales import (
    DailyShopTotals,
    StreamingMonthlyFeatures,
    SalesRouter,
)

RECORDS = numbered(shop.SALES)
# Simulate out-of-order arrival: later records arrive first, and October's records span both batches.
LATER, EARLIER = RECORDS[7:], RECORDS[:7]


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes one input file per batch, then restarts the job to process all available data."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run(job, *batches, input_schema=schema.SALES_SCHEMA):
        for rows in batches:
            pq.write_table(
                arrow_table(input_schema, rows),
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
            )
        job.catch_up(
            FileStreamSource(spark, input_dir, input_schema, files_per_batch=1)
        )
        return job.read()

    return run


@pytest.fixture
def fail_once(monkeypatch):
    """Return a function that makes the next update to the given table fail just before it commits."""

    def inject_failure(table_name):
        original_publish = files.publish_json

        def failing_publish(spark, file, content):
            if f"/{table_name}/" not in file:
                return original_publish(spark, file, content)
            monkeypatch.undo()
            raise InterruptedError

        monkeypatch.setattr(files, "publish_json", failing_publish)

    return inject_failure


def test_routes_each_record_exactly_once_and_preserves_date_string(
    spark, raw, deliver, tmp_path
):
    job = SalesRouter(spark, tmp_path / "job", TRAIN_VAL)
    expected_df = assign_splits(raw, TRAIN_VAL)
    assert collect_sorted_rows(deliver(job, [])) == []
    deliver(job, LATER, EARLIER)
    assert collect_sorted_rows(
        deliver(job), *expected_df.columns
    ) == collect_sorted_rows(expected_df)
    assert len(list((tmp_path / "job" / "sales").glob("split=*"))) == 4


def test_running_job_ingests_new_csv_file(spark, tmp_path):
    header = ["row_seq", "date", *list(schema.SALES_SCHEMA)[2:]]
    csv_path = write_csv(
        tmp_path / "night.csv",
        header,
        [(*record, "2016-01-01 02:00:00") for record in RECORDS],
    )
    job = SalesRouter(spark, tmp_path / "job", TRAIN_VAL)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    query = job.start(
        FileStreamSource(spark, input_dir, file_format="csv"), every="100 milliseconds"
    )
    try:
        csv_path.rename(input_dir / csv_path.name)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.read(), *schema.SALES_SCHEMA) == [
        (*record, datetime(2016, 1, 1, 2)) for record in RECORDS
    ]


def test_quarantines_malformed_csv_files_without_stopping_stream(spark, tmp_path):
    header = ["row_seq", "date", *list(schema.SALES_SCHEMA)[2:]]
    rows = [(*record, None) for record in RECORDS]
    job = SalesRouter(spark, tmp_path / "job", TRAIN_VAL)
    input_dir = tmp_path / "in box"
    write_csv(input_dir / "no price.csv", header[:4], [rows[0][:4]])
    job.catch_up(FileStreamSource(spark, input_dir, file_format="csv"))
    write_csv(
        input_dir / "reordered [2].csv",
        [*header[::-1], "note"],
        [(*row[::-1], "x") for row in rows[:5]],
        "\r\n",
    )
    write_csv(input_dir / "surplus 5%+.csv", header, [rows[0], (*rows[1], 1)])
    write_csv(input_dir / "letters.csv", header, [rows[0], ("one", *rows[1][1:])])
    write_csv(input_dir / "plain.csv", header, rows[5:])
    job.catch_up(FileStreamSource(spark, input_dir, file_format="csv"))
    assert collect_sorted_rows(job.read(), *schema.SALES_SCHEMA) == rows
    expected = [("letters.csv", 1), ("no price.csv", 0), ("surplus 5%+.csv", 1)]
    assert collect_sorted_rows(job.set_aside_files(), "file", "batch") == expected


@pytest.mark.parametrize(
    "kind",
    [StreamingMonthlyFeatures, StreamingLastValueForecast, StreamingForecastEvaluator],
)
def test_rows_written_scale_with_batch_size_not_grid_size(
    spark, catalog, deliver, tmp_path, kind
):
    def count_written_rows():
        return sum(
            pq.read_metadata(file).num_rows for file in job.folder.rglob("*.parquet")
        )

    pairs = [(shop_id, item_id) for item_id in range(200) for shop_id in range(20)]
    grid_df = shop.table(spark, schema.GRID_SCHEMA, numbered(pairs)).withColumn(
        "prediction", F.lit(1.0)
    )
    job = kind(
        spark,
        tmp_path / "job",
        *(
            [catalog]
            if kind is StreamingMonthlyFeatures
            else [grid_df, LAST_FULL_MONTH]
        ),
    )
    sales = numbered(("2015-10-02", *pair, 1, 1) for pair in pairs)
    deliver(job, sales)
    count_before = count_written_rows()
    deliver(job, sales[:20])
    assert 20 <= count_written_rows() - count_before <= 40


@pytest.mark.parametrize("failing_table", ["errors", "pairs"])
def test_forecast_evaluator_recovers_from_mid_batch_failure(
    spark, deliver, fail_once, tmp_path, failing_table
):
    forecast_df = shop.table(
        spark,
        {**schema.GRID_SCHEMA, "prediction": "double"},
        [(0, 1, 10, 0.1 + 0.1 + 0.1)],
    )
    job = StreamingForecastEvaluator(
        spark, tmp_path / "job", forecast_df, LAST_FULL_MONTH
    )
    sale = (1, "2015-10-02", 1, 10, 1, 0.1)
    deliver(job, [sale])
    fail_once(failing_table)
    with pytest.raises(StreamingQueryException):
        deliver(job, [sale])
    assert collect_sorted_rows(deliver(job, [sale])) == [(1, 1, 1, 0)]


def test_monthly_features_recover_from_mid_batch_failure(
    spark, raw, catalog, deliver, fail_once, tmp_path
):
    job = StreamingMonthlyFeatures(spark, tmp_path / "job", catalog)
    committed_rows = collect_sorted_rows(deliver(job, LATER))
    fail_once("totals")
    with pytest.raises(StreamingQueryException):
        deliver(job, EARLIER)
    assert collect_sorted_rows(job.read()) == committed_rows
    assert collect_sorted_rows(deliver(job, [])) == collect_sorted_rows(
        monthly_features(filter_valid_sales(raw), catalog)
    )


def test_older_record_does_not_overwrite_latest_value(spark, grid, deliver, tmp_path):
    edge_case_grid_df = grid.union(
        shop.table(spark, schema.GRID_SCHEMA, [(4, 1, 10), (5, None, 10)])
    )
    job = StreamingLastValueForecast(
        spark, tmp_path / "job", edge_case_grid_df, LAST_FULL_MONTH
    )
    assert collect_sorted_rows(deliver(job, EARLIER[:6]))[0] == (0, 15, 6)
    expected = [
        (0, 6, 8),
        (1, 0, 10),
        (2, 20, 11),
        (3, 0, None),
        (4, 6, 8),
        (5, 0, None),
    ]
    assert collect_sorted_rows(deliver(job, LATER, EARLIER[6:])) == expected


def test_forecast_error_updates_as_sales_arrive(spark, deliver, tmp_path):
    rows = [
        (0, 1, 10, 10),
        (1, 1, 10, 16),
        (2, 1, None, 0),
        (3, 2, 11, 7),
        (4, None, 10, 3),
    ]
    forecast_df = shop.table(
        spark, {**schema.GRID_SCHEMA, "prediction": "double"}, rows
    )
    job = StreamingForecastEvaluator(
        spark, tmp_path / "job", forecast_df, LAST_FULL_MONTH
    )
    assert collect_sorted_rows(deliver(job, EARLIER)) == [
        (1, 3, 2, pytest.approx(math.sqrt(90 / 3))),
        (2, 1, 0, 7),
    ]
    restarted_job = StreamingForecastEvaluator(
        spark,
        job.folder,
        forecast_df.withColumn("prediction", F.lit(0.0)),
        LAST_FULL_MONTH,
    )
    assert collect_sorted_rows(deliver(restarted_job, LATER)) == [
        (1, 3, 2, pytest.approx(math.sqrt(116 / 3))),
        (2, 1, 1, 4),
    ]


def test_late_arrival_detection_is_independent_of_other_records(
    spark, deliver, fail_once, tmp_path
):
    arrivals = [(1, datetime(2015, 1, 8, 23, 59)), (2, datetime(2015, 1, 9)), (4, None)]
    job = DailyShopTotals(spark, tmp_path / "job")
    deliver(job, [(0, "2031-05-17", 1, 1, 5, 30, datetime(2015, 1, 1))])
    fail_once("totals")
    with pytest.raises(StreamingQueryException):
        deliver(
            job,
            numbered(
                ("2015-01-01", 1, 1, 5, units, loaded_at)
                for units, loaded_at in arrivals
            ),
        )
    assert collect_sorted_rows(deliver(job)) == [
        (1, date(2015, 1, 1), 2, 5, 1, 2),
        (1, date(2031, 5, 17), 1, 30, 0, 0),
    ]
    assert collect_sorted_rows(job.late_sales(), "row_seq", "batch") == [(2, 1)]


def test_streaming_scorer_clips_predictions_and_keeps_unscorable_rows(
    spark, deliver, tmp_path
):
    train_df = shop.table(
        spark, {"item_price": "double", LABEL_COL: "double"}, [(1, 30), (100, 2)]
    )
    fit_boosted_trees(
        train_df, BoostingSettings(n_estimators=1, learning_rate=1.0)
    ).save(spark, tmp_path / "model")
    job = StreamingModelScorer(spark, tmp_path / "job", tmp_path / "model")
    input_schema = {"item_price": "double"}
    deliver(job, [(1,), (None,)], input_schema=input_schema)
    assert collect_sorted_rows(
        deliver(job, [(100,)], [(1,)], input_schema=input_schema)
    ) == [(None, None), (1, 20), (1, 20), (100, 2)]
