"""Check that the files exported by queries match the DataFrames they return."""

import pytest

from tests.shop import read_csv_parts, collect_sorted_rows
from tillcast.queries import baselines, features, steps
from tillcast.schema import COUNT_COL, MONTH_COL, PAIR_KEYS


@pytest.mark.parametrize(
    "query",
    [
        baselines.previous_month_forecast,
        baselines.smoothed_forecast,
        baselines.extend_to_grid,
    ],
)
def test_submission_lists_each_grid_id_once_in_order(
    spark, awkward_tables, tmp_path, query
):
    result_df = (
        query(spark, awkward_tables, tmp_path).select("grid_id", COUNT_COL).distinct()
    )
    header, rows = read_csv_parts(tmp_path)
    assert header == ["ID", COUNT_COL]
    assert [
        (int(grid_id), float(value)) for grid_id, value in rows
    ] == collect_sorted_rows(result_df)
    assert [int(grid_id) for grid_id, _ in rows] == list(range(len(rows)))


def test_target_grid_is_written_with_source_headers(spark, awkward_tables, tmp_path):
    result_df = features.build_target_grid(spark, awkward_tables, tmp_path)
    header, rows = read_csv_parts(tmp_path)
    assert header == ["ID", *PAIR_KEYS]
    assert sorted(tuple(map(int, row)) for row in rows) == collect_sorted_rows(
        result_df
    )


def test_prepare_test_features_writes_to_test_folder(spark, awkward_tables, tmp_path):
    result_df = features.prepare_test_features(spark, awkward_tables, tmp_path)
    header, rows = read_csv_parts(tmp_path / "test")
    assert (header, len(rows)) == (result_df.columns, result_df.count())


def test_ordered_counts_are_sorted_by_month_shop_and_item(spark, awkward_tables):
    rows = steps.ordered_counts(spark, awkward_tables).collect()
    keys = [tuple(row[name] for name in (MONTH_COL, *PAIR_KEYS)) for row in rows]
    assert keys == sorted(keys)
