"""Retrying a task after a partial failure must not drop, duplicate or miscount rows."""

import pytest
from pyspark import TaskContext

from tests.shop import read_csv_parts, collect_sorted_rows
from tillcast.plans.monthly_tables import IncrementalCounts, export_sorted_counts
from tillcast.sources.writers import write_table


@pytest.fixture
def flaky_raw(raw):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure")

    return raw.mapInArrow(fail_on_first_attempt, raw.schema)


def test_written_rows_are_counted_once(raw, flaky_raw, tmp_path):
    assert (
        write_table(flaky_raw, tmp_path)
        == len(read_csv_parts(tmp_path)[1])
        == raw.count()
    )


def test_row_numbers_are_stable_across_retries(raw, flaky_raw, tmp_path):
    expected = collect_sorted_rows(export_sorted_counts(raw, tmp_path / "steady"))
    assert (
        collect_sorted_rows(export_sorted_counts(flaky_raw, tmp_path / "flaky"))
        == expected
    )


def test_merges_count_each_sale_once(spark, raw, flaky_raw, tmp_path):
    baseline = IncrementalCounts(spark, tmp_path / "steady")
    flaky = IncrementalCounts(spark, tmp_path / "flaky")
    for batch_id in (1, 2):
        baseline.merge(batch_id, raw)
        flaky.merge(batch_id, flaky_raw)
    assert collect_sorted_rows(flaky.read()) == collect_sorted_rows(baseline.read())
