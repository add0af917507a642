"""Tests for detecting which stages need to rerun. All files and records are synthetic."""

import os
from dataclasses import replace

import pytest

from tests.shop import collect_sorted_rows, write_source_folder
from tests.work_done import work_done
from tillcast.periods import TRAIN_VAL, train_val_windows
from tillcast.plans.workflow import Workflow, fingerprint
from tillcast.schema import COUNT_COL, PAIR_MONTH_KEYS
from tillcast.sources.readers import read_features

DATA_FILE_PATHS = [
    "part-0.csv",
    "50% off é.csv",
    "2015/10/part-1.csv",
    "_split=val/part-2.csv",
]
HIDDEN_FILE_PATHS = [
    "_SUCCESS",
    ".notes",
    "_temporary/0/part-3.csv",
    ".staging/part-4.csv",
    "part-5.csv._COPYING_",
]


def write_file_with_mtime(path, text="rows", changed=1):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)
    os.utime(path, (changed, changed))


def test_up_to_date_workflow_runs_no_spark_tasks(spark, source_folder, tmp_path):
    workflow = Workflow(spark, source_folder, tmp_path / "work")
    workflow.run(until="prepare")
    with work_done(spark) as metrics:
        assert not any(
            outcome.ran for outcome in workflow.run(until="prepare").values()
        )
    assert metrics.n_tasks == 0


def test_fingerprint_covers_only_files_spark_reads(spark, tmp_path):
    for name in DATA_FILE_PATHS:
        write_file_with_mtime(tmp_path / name)
    original_fingerprint = fingerprint(spark, [str(tmp_path)])
    for name in HIDDEN_FILE_PATHS:
        write_file_with_mtime(tmp_path / name)
    write_file_with_mtime(tmp_path / "empty.csv", "")
    assert fingerprint(spark, [str(tmp_path)]) == original_fingerprint
    assert (
        original_fingerprint[0]
        == len(DATA_FILE_PATHS)
        == spark.read.text(str(tmp_path), recursiveFileLookup=True).count()
    )
    assert (
        fingerprint(spark, [str(tmp_path / name) for name in reversed(DATA_FILE_PATHS)])
        == original_fingerprint
    )
    assert fingerprint(spark, [str(tmp_path), str(tmp_path / "missing")]) is None


@pytest.mark.parametrize(
    "change",
    [
        lambda path: write_file_with_mtime(path, "more rows"),
        lambda path: write_file_with_mtime(path, changed=2),
        lambda path: write_file_with_mtime(path.with_name("another.csv")),
        lambda path: path.rename(path.with_name("another.csv")),
    ],
    ids=["size", "time", "added", "renamed"],
)
def test_fingerprint_detects_nested_file_changes(spark, tmp_path, change):
    path = tmp_path / "2015" / "sales.csv"
    write_file_with_mtime(path)
    original_fingerprint = fingerprint(spark, [str(tmp_path)])
    change(path)
    assert fingerprint(spark, [str(tmp_path)]) != original_fingerprint


def test_rerun_with_new_date_windows_handles_null_keys_duplicates_and_empty_split(
    spark, tmp_path
):
    duplicate_rows = [("2015-09-02", 1, 10, 5, 2)] * 2
    null_key_rows = [
        ("2015-09-03", None, 10, 5, 1),
        ("2015-09-03", 1, None, 5, 1),
        (None, 1, 10, 5, 1),
    ]
    source_dir = write_source_folder(
        tmp_path / "source",
        [*duplicate_rows, *null_key_rows, ("2015-10-01", 1, 10, 5, 1)],
    )
    workflow = Workflow(spark, source_dir, tmp_path / "work", file_format="parquet")
    workflow.run(until="prepare")
    shifted_workflow = replace(
        workflow, windows=train_val_windows("2000-01-01", "2015-09-01", "2015-10-01")
    )
    assert shifted_workflow.run(until="prepare") == {
        "split": (True, {"train": 0, "val": 4, "outside": 1, "unreadable": 1}),
        "prepare": (True, {"train": 0, "val": 1}),
    }
    train_df, val_df = (
        read_features(spark, f"{workflow.prepared_folder}/{split}")
        for split in TRAIN_VAL
    )
    assert collect_sorted_rows(train_df) == [] and collect_sorted_rows(
        val_df, *PAIR_MONTH_KEYS, COUNT_COL
    ) == [(1, 10, 33, 4)]
