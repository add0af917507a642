"""Tests for the split that infers day/month order per till. All records, including malformed ones, are synthetic."""

import re
from datetime import date

import pytest

from tests.shop import numbered, read_csv_parts, collect_sorted_rows, table, write_csv
from tests.work_done import work_done
from tillcast.periods import TRAIN_VAL
from tillcast.plans import stages
from tillcast.schema import TILL_RECORDS_SCHEMA

HEADER = ["till_id", "date", "shop_id", "item_id", "item_price", "item_cnt_day"]
SALE_FIELDS = ["1", "10", "5.0", "1.0"]
ZERO_COUNTS = {"train": 0, "val": 0, "outside": 0, "timed": 0, "unreadable": 0}


@pytest.fixture
def split(spark, tmp_path):
    """Provide a function that splits (till_id, date, *extra) records and returns the row count report."""

    def run_split(records, extra_columns=(), file_format="csv"):
        rows = [
            (till_id, date_string, *SALE_FIELDS, *extra)
            for till_id, date_string, *extra in records
        ]
        sales_path = write_csv(tmp_path / "sales.csv", [*HEADER, *extra_columns], rows)
        return stages.split_with_inferred_dates(
            spark, sales_path, tmp_path / "out", TRAIN_VAL, file_format=file_format
        )

    return run_split


def read_split_rows(base_dir):
    """Return the sorted rows of the train, val and quarantine outputs, omitting the SALE_FIELDS columns."""
    splits = (
        read_csv_parts(stages.get_split_folder(base_dir / "out", name))[1]
        for name in (*TRAIN_VAL, stages.QUARANTINE)
    )
    return [sorted((*row[:2], *row[len(HEADER) :]) for row in rows) for rows in splits]


def test_valid_and_quarantined_rows_are_read_back_once(spark, split):
    records = [(1, "13/09/15"), (1, "2/10/15"), (2, "soon"), (2, "1999-01-01")] * 50
    with work_done(spark) as metrics:
        assert split(records) == ZERO_COUNTS | {
            "train": 50,
            "val": 50,
            "outside": 50,
            "unreadable": 50,
        }
    # One header row, then one pass each for date order inference, date parsing and the output.
    assert metrics.n_rows_read <= 1 + 3 * len(records)


def test_handles_null_till_ids_missing_dates_and_duplicates(split, tmp_path):
    unambiguous = [
        (1, "13/09/15"),
        (1, "13/09/15"),
        (1, "09/14/15"),
        (2, "13/09/15"),
        (2, "09/14/15"),
        (None, "13/09/15"),
    ]
    others = [
        (1, "2/10/15"),
        (2, "2/10/15"),
        (None, "2/10/15"),
        (1, "2/10/15 9:30"),
        (1, "2/12/15"),
        *[(1, None)] * 2,
    ]
    assert split(unambiguous + others) == {
        "train": 8,
        "val": 1,
        "outside": 1,
        "timed": 1,
        "unreadable": 2,
    }
    train, val, quarantined = read_split_rows(tmp_path)
    assert [till_id for till_id, day in train if day == "2015-02-10"] == [
        "",
        "2",
    ] and len(train) == 8
    assert val == [("1", "2015-10-02")]
    assert quarantined == [
        *[("1", "", "", "unreadable")] * 2,
        ("1", "2/10/15 9:30", "2015-10-02", "timed"),
        ("1", "2/12/15", "2015-12-02", "outside"),
    ]


def test_rerun_overwrites_output_even_for_empty_splits(split, tmp_path):
    assert split([(1, "20151002")]) == ZERO_COUNTS | {"val": 1}
    assert read_split_rows(tmp_path) == [[], [("1", "2015-10-02")], []]
    assert split([(1, "19990101")]) == ZERO_COUNTS | {"outside": 1}
    assert read_split_rows(tmp_path) == [
        [],
        [],
        [("1", "19990101", "1999-01-01", "outside")],
    ]
    assert split([]) == ZERO_COUNTS
    assert read_split_rows(tmp_path) == [[], [], []]


def test_raises_and_preserves_previous_output_when_no_date_parses(split, tmp_path):
    split([(1, "20151002")])
    with pytest.raises(ValueError, match="no date .* is readable.*soon"):
        split([(1, "soon"), (1, None)])
    assert read_split_rows(tmp_path) == [[], [("1", "2015-10-02")], []]


def test_input_columns_do_not_collide_with_internal_columns(spark, split, tmp_path):
    extra_columns = ["is_kept", "reason", "split"]
    split(
        [(1, "20151002", "a", "b", "c"), (1, "soon", "d", "e", "f")],
        extra_columns,
        "parquet",
    )
    val_df, quarantine_df = (
        spark.read.parquet(stages.get_split_folder(tmp_path / "out", name))
        for name in ("val", "set_aside")
    )
    assert val_df.columns == [*HEADER, *extra_columns] and collect_sorted_rows(
        val_df, *extra_columns
    ) == [("a", "b", "c")]
    assert quarantine_df.columns == [*HEADER, *extra_columns, "sale_day", "reason_"]
    assert collect_sorted_rows(quarantine_df, *extra_columns, "reason_") == [
        ("d", "e", "f", "unreadable")
    ]
