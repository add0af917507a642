"""Tests for the file-based batch jobs, using a synthetic source folder."""

import json
import math
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import shop
from tests.shop import raw_sales, read_csv_parts, collect_sorted_rows, stop, write_csv
from tillcast import cli, files, schema
from tillcast.functions.dates import MONTH_FIRST_FORMATS
from tillcast.models.forecaster import Forecaster
from tillcast.models.settings import BoostingSettings
from tillcast.operators.evaluation import with_actuals
from tillcast.operators.monthly import aggregate_monthly_counts
from tillcast.operators.sales import filter_valid_sales
from tillcast.periods import LAST_FULL_MONTH, THREE_WAY, TRAIN_VAL, train_val_windows
from tillcast.plans import forecasts, monthly_tables, stages
from tillcast.plans.model_store import ModelStore
from tillcast.plans.workflow import STAGES, Workflow
from tillcast.schema import COUNT_COL, MONTH_COL, PAIR_MONTH_KEYS
from tillcast.sources.merged import MergedTable
from tillcast.sources.readers import GRID_FILE, SALES_FILE, read_features

ONE_TREE = BoostingSettings(n_estimators=1, max_depth=1)
SPLIT_DATES = ("2000-01-01", "2015-10-01", "2015-11-01")
SALES_HEADER = ["date", "shop_id", "item_id", "item_price", "item_cnt_day"]
SUBMISSION_HEADER = ["ID", "item_cnt_month"]


@pytest.fixture
def command(spark, capsys):
    """Return a function that runs the CLI and parses its JSON report."""

    def run(*args):
        cli.main(list(map(str, args)), spark)
        return json.loads(capsys.readouterr().out)

    return run


def get_modification_times(folder):
    return {
        file: file.stat().st_mtime_ns
        for file in Path(folder).rglob("*")
        if file.is_file()
    }


def ran(outcomes):
    return [name for name, outcome in outcomes.items() if outcome.ran]


def write_prepared(folder, rows):
    """Write a features CSV from (shop, item, count, price) tuples and return its folder."""
    features = [
        (*pair, 33, count, 2015, 9, price, "name", 1, "group")
        for *pair, count, price in rows
    ]
    return write_csv(folder / "data.csv", list(schema.FEATURES_SCHEMA), features).parent


@pytest.mark.parametrize("extra", ["note", "split", "sale_day"])
def test_split_preserves_headers_and_extra_columns_and_quarantines_unparseable_dates(
    spark, tmp_path, extra
):
    header = [extra, *SALES_HEADER]
    rows = [
        ('a,\n"b"', "30.09.2015", "", 1, "NaN", -1),
        ("c", "2015-10-01 08:00:00", 1, 1, 1, 1),
        ("d", "1999-01-01", 1, 1, 1, 1),
    ]
    sales_path = write_csv(tmp_path / "sales.csv", header, rows)
    output_dir = tmp_path / "out"
    for _ in range(2):
        report = stages.split_train_val(
            spark, sales_path, output_dir, *SPLIT_DATES, multiline=True
        )
    assert report == {"train": 1, "val": 0, "outside": 1, "unreadable": 1}
    expected_row = ['a,\n"b"', "2015-09-30", "", "1", "", "-1.0"]
    assert read_csv_parts(stages.get_split_folder(output_dir, "train")) == (
        header,
        [expected_row],
    )
    assert read_csv_parts(stages.get_split_folder(output_dir, "val")) == (header, [])
    assert read_csv_parts(stages.get_split_folder(output_dir, "unreadable"))[1][0][
        :2
    ] == ["c", "2015-10-01 08:00:00"]


@pytest.mark.parametrize("n_lines", [3, 8000], ids=["tiny", "8 MB"])
def test_irregular_csv_lines_are_handled_consistently_across_file_sizes(
    spark, source_folder, tmp_path, n_lines
):
    def write_sales(*trailing_lines):
        valid_lines = f"2015-09-01,1,10,5,1,{'x' * 1000}\n" * n_lines
        sales_path.write_bytes(
            "".join(
                [",".join(SALES_HEADER), ",note\n", valid_lines, *trailing_lines]
            ).encode()
        )

    sales_path = tmp_path / "sales.csv"
    prepared_dir = tmp_path / "prepared"
    jobs = (
        lambda: stages.split_train_val(
            spark, sales_path, tmp_path / "splits", *SPLIT_DATES
        ),
        lambda: stages.prepare_splits(
            spark, sales_path, sales_path, source_folder, prepared_dir
        ),
    )
    write_sales(
        " \n", '2015-10-01,2,10,9,3,12" disc\r\n', "\r\n", "2015-10-02,2,10,7,4,\n"
    )
    expected_reports = [
        {"train": n_lines, "val": 2, "outside": 0, "unreadable": 0},
        {"train": 2, "val": 2},
    ]
    assert [job() for job in jobs] == expected_reports
    assert collect_sorted_rows(
        read_features(spark, prepared_dir / "val").where("shop_id = 2"),
        COUNT_COL,
        "item_price",
    ) == [(7, 8)]
    write_sales("2015-10-01,2,10,9,17,3,a decimal comma\n")
    for job in jobs:
        with pytest.raises(Exception, match="MALFORMED"):
            job()


def test_nonstandard_dates_require_explicit_format_or_inference(
    command, source_folder, tmp_path
):
    records = [
        ("2015/10/02", 1),
        ("13/09/15", 1),
        ("2/10/15", 1),
        ("2/10/15", 2),
        ("2 Oct 2015 9:30", 2),
        ("soon", 2),
    ]
    sales_path = write_csv(
        source_folder / SALES_FILE,
        SALES_HEADER,
        [(*record, 10, 1, 1) for record in records],
    )
    with pytest.raises(ValueError, match="no date .* is readable.*2015/10/02"):
        command("split", sales_path, tmp_path / "out")
    assert (
        command("split", sales_path, tmp_path / "out", "--day-formats", "yyyy/MM/dd")[
            "val"
        ]
        == 1
    )
    report = command(
        "split", sales_path, tmp_path / "out", "--infer-dates-by", "shop_id"
    )
    assert report == {"train": 2, "val": 2, "outside": 0, "timed": 1, "unreadable": 1}
    assert {folder.name for folder in tmp_path.glob("out/split=*")} == {
        "split=train",
        "split=val",
        "split=set_aside",
    }
    header, rows = read_csv_parts(
        stages.get_split_folder(tmp_path / "out", stages.QUARANTINE)
    )
    assert header == [*SALES_HEADER, "sale_day", "reason"]
    assert {(row[0], *row[-2:]) for row in rows} == {
        (records[4][0], "2015-10-02", "timed"),
        ("soon", "", "unreadable"),
    }
    outcomes = command(
        "run",
        source_folder,
        tmp_path / "work",
        "--infer-dates-by",
        "shop_id",
        "--until",
        "prepare",
    )
    assert outcomes["prepare"]["report"] == {"train": 2, "val": 1}

    write_csv(sales_path, SALES_HEADER, [("soon", 1, 1, 1, 1)])
    with pytest.raises(ValueError, match="no date"):
        command("split", sales_path, tmp_path / "out", "--infer-dates-by", "shop_id")


def test_prepared_test_set_can_be_scored_and_is_cleared_on_rerun(
    spark, source_folder, raw, grid, catalog, tmp_path
):
    sales_path = source_folder / SALES_FILE
    prepared_dir = tmp_path / "prepared"
    model_dir = tmp_path / "model"
    stages.prepare_splits(spark, sales_path, sales_path, source_folder, prepared_dir)
    stages.train_model(spark, prepared_dir / "train", model_dir, ONE_TREE)
    forecasts.prepare_test_folder(
        grid,
        filter_valid_sales(raw),
        catalog,
        prepared_dir,
        LAST_FULL_MONTH.month_after(),
    )
    scored_df = Forecaster.load(spark, model_dir).score(
        read_features(spark, prepared_dir / "test"), allow_missing=True
    )
    assert collect_sorted_rows(scored_df.where("prediction > 0"), "item_id") == [
        (10,),
        (10,),
        (11,),
    ]
    stages.prepare_splits(spark, sales_path, sales_path, source_folder, prepared_dir)
    assert list((prepared_dir / "test").iterdir()) == []


def test_model_store_promotes_only_better_versions_and_restores_any(
    spark, source_folder, tmp_path, monkeypatch
):
    def retrain(train_label, val_label):
        train_dir = write_prepared(tmp_path / "train", [(1, 10, train_label, 5)])
        val_dir = write_prepared(tmp_path / "val", [(1, 10, val_label, 5)])
        return ModelStore(spark, store.folder).retrain(
            train_dir, val_dir, source_folder, ONE_TREE
        )

    store = ModelStore(spark, tmp_path / "store")
    with pytest.raises(FileNotFoundError):
        store.load()
    assert retrain(4, 6)["settings"]["n_estimators"] == 1
    retrain(8, 6)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "publish_json", stop)
        retrain(6, 6)
    assert store.load().mean_label == 4
    retrain(10, 20)
    assert (store.load().mean_label, store.load(1).mean_label) == (10, 4)
    cli.main(["restore", str(store.folder), "2"], spark)
    assert store.load().mean_label == 8
    assert collect_sorted_rows(
        store.history(),
        "entry",
        "version",
        "last_month",
        "rmse",
        "rival_rmse",
        "live_version",
    ) == [
        (1, 1, 33, 1, None, 1),
        (2, 2, 33, 1, 1, 1),
        (3, 3, 33, 5, 8, 3),
        (4, 2, None, None, None, 2),
    ]


def test_split_rerun_overwrites_all_previous_output(spark, source_folder, tmp_path):
    output_dir = tmp_path / "out"
    stages.split_sales(spark, source_folder / SALES_FILE, output_dir, THREE_WAY)
    report = stages.split_sales(
        spark, source_folder / SALES_FILE, output_dir, TRAIN_VAL, MONTH_FIRST_FORMATS
    )
    assert (report["train"], report["val"]) == (5, 8)
    row_counts = {
        folder.name: len(read_csv_parts(folder)[1])
        for folder in output_dir.glob("split=*")
    }
    assert row_counts == {"split=train": 5, "split=val": 8, "split=unreadable": 1}


def test_training_and_evaluation_quarantine_rows_with_missing_price(
    spark, source_folder, tmp_path
):
    train_dir = write_prepared(
        tmp_path / "train", [(1, 10, 4, 5), (1, 10, 6, 5), (2, 11, 20, "")]
    )
    val_dir = write_prepared(
        tmp_path / "val", [(1, 10, 9, 5), (2, 11, 20, ""), (3, 10, 1, 5)]
    )
    model_card = stages.train_model(spark, train_dir, tmp_path / "model", ONE_TREE)
    assert (
        model_card["n_train"],
        model_card["n_set_aside"],
        model_card["settings"]["n_estimators"],
    ) == (2, 1, 1)
    assert len(read_csv_parts(tmp_path / "model" / "set_aside")[1]) == 1

    stages.evaluate_model(
        spark, val_dir, source_folder, tmp_path / "model", tmp_path / "metrics.json"
    )
    expected = {
        "n_rows": 4,
        "n_scored": 1,
        "mean_rmse": 2.0,
        "rmse": 2.0,
        "n_set_aside": 1,
    }
    assert json.loads((tmp_path / "metrics.json").read_text()) == {
        **expected,
        "model_id": model_card["model_id"],
    }


def test_submission_has_one_prediction_per_id(spark, source_folder, tmp_path):
    train_dir = write_prepared(tmp_path / "train", [(1, 10, 5, 5)])
    val_dir = write_prepared(tmp_path / "val", [(1, 10, 10, 5)] * 2)
    result_df, metrics = forecasts.fit_and_submit(
        spark, train_dir, val_dir, source_folder, tmp_path / "out", ONE_TREE
    )
    assert result_df.count() == 5 and metrics["rmse"] == pytest.approx(math.sqrt(10))
    expected = [["0", "5.0"], ["1", "0.0"], ["2", "0.0"], ["3", "0.0"]]
    assert read_csv_parts(tmp_path / "out" / "submission") == (
        SUBMISSION_HEADER,
        expected,
    )


def test_reruns_only_stages_downstream_of_a_change(spark, source_folder, tmp_path):
    workflow = Workflow(spark, source_folder, tmp_path / "work", settings=ONE_TREE)
    first_run = workflow.run()
    assert ran(first_run) == list(STAGES) and first_run["prepare"].report == {
        "train": 2,
        "val": 3,
    }
    val_df = read_features(spark, f"{workflow.prepared_folder}/val")
    assert set(collect_sorted_rows(val_df, *schema.ITEMS_SCHEMA)) == set(shop.ITEMS[:2])
    assert list(Path(workflow.prepared_folder, "test").iterdir()) == []

    mtimes_before = get_modification_times(workflow.work_folder)
    assert workflow.run() == {
        name: (False, outcome.report) for name, outcome in first_run.items()
    }
    assert get_modification_times(workflow.work_folder) == mtimes_before

    write_csv(source_folder / GRID_FILE, ("ID", "shop_id", "item_id"), shop.GRID[:3])
    assert ran(workflow.run()) == ["evaluate"]
    retuned_workflow = replace(workflow, settings=replace(ONE_TREE, n_estimators=2))
    assert ran(retuned_workflow.run(until="train")) == ["train"]
    with pytest.raises(RuntimeError, match="earlier model"):
        retuned_workflow.metrics()
    assert ran(retuned_workflow.run()) == ["evaluate"]
    assert (
        retuned_workflow.metrics()["model_id"]
        == Forecaster.load(spark, workflow.model_location).model_id
    )


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_changing_date_windows_rebuilds_splits_and_features(
    spark, source_folder, tmp_path, file_format
):
    workflow = Workflow(
        spark, source_folder, tmp_path / "work", file_format=file_format
    )
    workflow.run(until="prepare")
    shifted_workflow = replace(
        workflow, windows=train_val_windows("2000-01-01", "2015-09-01", "2015-10-01")
    )
    assert ran(shifted_workflow.run(until="prepare")) == ["split", "prepare"]
    months = [
        collect_sorted_rows(
            read_features(spark, f"{workflow.prepared_folder}/{split}"), MONTH_COL
        )
        for split in TRAIN_VAL
    ]
    assert months == [[(1,)], [(33,)]]


def test_interrupted_run_resumes_at_incomplete_stage(
    spark, source_folder, tmp_path, monkeypatch
):
    workflow = Workflow(spark, source_folder, tmp_path / "work")
    original_write = stages.write_table

    def write_train_only(df, folder, file_format):
        return (
            stop()
            if folder.endswith("val")
            else original_write(df, folder, file_format)
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stages, "write_table", write_train_only)
        workflow.run()
    with pytest.raises(RuntimeError, match="complete output of stage prepare"):
        workflow.run_stage("train")
    split_mtimes = get_modification_times(workflow.splits_folder)
    assert ran(workflow.run(until="prepare")) == ["prepare"]
    assert get_modification_times(workflow.splits_folder) == split_mtimes

    # Simulate corruption: truncate a part file, then the stage's completion record.
    next(Path(workflow.prepared_folder, "train").glob("part-*")).write_text("cut sho")
    assert workflow.run_stage("prepare") == (True, {"train": 2, "val": 3})
    Path(workflow.work_folder, "receipts", "prepare.json").write_text("")
    assert workflow.run_stage("prepare").ran


def test_cli_runs_workflow_from_params_file(spark, source_folder, tmp_path, capsys):
    pytest.importorskip("yaml")
    params_path = tmp_path / "run.yaml"
    params_path.write_text(
        "split: {train_start_date: 2013-01-01, train_end_date: '2015-09-01', val_end_date: 2015-10-01}\n"
        "train: {n_estimators: 1, verbose: true}\n"
    )
    cli.main(
        [
            "run",
            str(source_folder),
            str(tmp_path / "work"),
            "--params",
            str(params_path),
        ],
        spark,
    )
    assert json.loads(capsys.readouterr().out)["evaluate"]["report"]["rmse"] == 7.5


def test_cli_runs_individual_stages_with_custom_paths(command, source_folder, tmp_path):
    splits_dir, prepared_dir, model_dir, params_path = (
        tmp_path / name for name in ("splits", "prepared", "model", "run.json")
    )
    params_path.write_text(json.dumps({"train": {"n_estimators": 1, "loss": "lad"}}))
    assert (
        command("split", source_folder / SALES_FILE, splits_dir, "--three-way")[
            "validation"
        ]
        == 1
    )
    train_dir, val_dir = (
        stages.get_split_folder(splits_dir, name) for name in ("train", "validation")
    )
    assert command("prepare", train_dir, val_dir, source_folder, prepared_dir) == {
        "train": 1,
        "val": 1,
    }
    assert (
        command("train", prepared_dir / "train", model_dir, "--params", params_path)[
            "settings"
        ]["loss"]
        == "absolute_error"
    )
    assert (
        command(
            "evaluate",
            prepared_dir / "val",
            source_folder,
            model_dir,
            tmp_path / "scores.json",
        )["rmse"]
        == 7.5
    )


def test_cli_writes_last_value_submission(spark, source_folder, tmp_path, capsys):
    for month in ("2015-09", "2015-10"):
        cli.main(
            ["last-value", str(source_folder), str(tmp_path / "out"), "--month", month],
            spark,
        )
        assert json.loads(capsys.readouterr().out) == {"n_rows": 4, "n_set_aside": 1}
    expected = [["0", "6.0"], ["1", "0.0"], ["2", "20.0"], ["3", "0.0"]]
    assert read_csv_parts(tmp_path / "out" / "submission") == (
        SUBMISSION_HEADER,
        expected,
    )


def score(spark, raw_df, grid_df, folder, predictions):
    submission_path = write_csv(
        folder / "submission.csv", SUBMISSION_HEADER, predictions
    )
    actuals_df = with_actuals(grid_df, raw_df, LAST_FULL_MONTH)
    return forecasts.score_submission(
        spark, submission_path, actuals_df, folder / "score.json"
    )


def test_scores_complete_submission(spark, raw, grid, tmp_path):
    metrics = score(spark, raw, grid, tmp_path, [(3, 0), (2, 20), (1, -1), (0, 23)])
    assert (
        metrics
        == json.loads((tmp_path / "score.json").read_text())
        == {"n_rows": 4, "mse": 6.25, "rmse": 2.5}
    )
    with pytest.raises(ValueError, match="grid is empty"):
        score(spark, raw, grid.limit(0), tmp_path, [])


@pytest.mark.parametrize(
    ("fault", "last_offers"),
    [
        ("missing_values", [(3, "")]),
        ("missing_values", [(3, "NaN")]),
        ("missing_ids", []),
        ("unknown_ids", [(3, 0), (4, 0)]),
        ("unknown_ids", [(3, 0), ("", 0)]),
        ("repeated_ids", [(3, 0), (3, 0)]),
    ],
)
def test_rejects_invalid_submission(spark, raw, grid, tmp_path, fault, last_offers):
    with pytest.raises(forecasts.InvalidSubmission, match=f"{{'{fault}': 1}}"):
        score(spark, raw, grid, tmp_path, [(0, 0), (1, 0), (2, 0), *last_offers])
    assert not (tmp_path / "score.json").exists()


def test_export_is_globally_sorted_across_part_files(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    keys = [
        (month, shop_id, item_id)
        for month in (2, 10)
        for shop_id in (-1, 9, 10)
        for item_id in (5, 40, 2**40)
    ]
    raw_df = raw_sales(
        spark, [(f"2013-{month:02}-01", *pair, 1, 1) for month, *pair in reversed(keys)]
    )
    monthly_tables.export_sorted_counts(raw_df, tmp_path)
    assert len(list(tmp_path.glob("part-*"))) > 1
    assert [
        tuple(map(int, row[:4])) for row in read_csv_parts(tmp_path)[1]
    ] == shop.numbered(keys)


def test_backfill_overwrites_only_target_month_partition(spark, raw, tmp_path):
    def read_stored_counts():
        return collect_sorted_rows(
            monthly_tables.read_counts(spark, tmp_path).where(
                "shop_id = 1 AND item_id = 10"
            ),
            MONTH_COL,
            COUNT_COL,
        )

    monthly_tables.store_counts(raw.where("row_seq IN (2, 6)"), tmp_path)
    january_mtimes = get_modification_times(tmp_path / f"{MONTH_COL}=1")
    for _ in range(2):
        monthly_tables.backfill_month(raw, tmp_path, 2015, 10)
        assert read_stored_counts() == [(1, 2), (34, 20)]
    monthly_tables.backfill_month(raw.limit(0), tmp_path, 2015, 10)
    assert (
        read_stored_counts() == [(1, 2)]
        and get_modification_times(tmp_path / f"{MONTH_COL}=1") == january_mtimes
    )


def test_incremental_merge_matches_full_recompute_in_any_batch_order(
    spark, raw, tmp_path
):
    counts = monthly_tables.IncrementalCounts(spark, tmp_path)
    columns = (*PAIR_MONTH_KEYS, COUNT_COL, "item_price")
    for batch_id in (5, 2, 0, 2, 1, 0):
        counts.merge(batch_id, raw.where(F.col("row_seq") % 3 == batch_id))
    assert collect_sorted_rows(counts.read(), *columns) == collect_sorted_rows(
        aggregate_monthly_counts(filter_valid_sales(raw)), *columns
    )
    assert collect_sorted_rows(
        counts.read().where(f"{MONTH_COL} = 1"), "n_sales", "last_delivery"
    ) == [(2, 2)]


def test_merge_is_atomic_and_writes_only_batch_rows(spark, raw, tmp_path, monkeypatch):
    counts = monthly_tables.IncrementalCounts(spark, tmp_path)
    late_df = raw_sales(spark, [("2013-01-09", 1, 10, 0, 1)])
    counts.merge(1, raw)
    before_df = counts.read()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "publish_json", stop)
        counts.merge(2, late_df)
    assert collect_sorted_rows(counts.read()) == collect_sorted_rows(before_df)

    counts.merge(2, late_df)
    assert collect_sorted_rows(counts.read().exceptAll(before_df)) == [
        (1, 10, 1, 3, 6, 100, 2)
    ]
    assert (
        spark.read.parquet(
            *set(counts.read().inputFiles()) - set(before_df.inputFiles())
        ).count()
        == 1
    )
    assert len(counts.table.superseded_folders()) == 1


def test_periodic_compaction_preserves_reader_snapshots(spark, tmp_path):
    table = MergedTable(
        spark, tmp_path, lambda df: df.groupBy("id").agg(F.sum("n").alias("n")), 2
    )
    snapshots, stored_row_counts = [], []
    for batch_id in (1, 2, 3, 3, 4):
        table.append(batch_id, spark.range(2).selectExpr("id", "1L AS n"))
        snapshots.append(table.read())
        stored_row_counts.append(table.uncombined().count())
    assert [collect_sorted_rows(df) for df in snapshots] == [
        [(0, n), (1, n)] for n in (1, 2, 3, 3, 4)
    ]
    assert stored_row_counts == [2, 4, 2, 2, 4] and len(table.superseded_folders()) == 3
