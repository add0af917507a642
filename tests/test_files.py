"""Tests for readers, writers and the shared scratch folder."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.shop import (
    EDGE_CASE_NAMES,
    raw_sales,
    read_csv_parts,
    collect_sorted_rows,
    table,
    write_csv,
)
from tillcast import files, schema, scratch
from tillcast.sources import readers, writers

SALES_HEADER = ("date", "shop_id", "item_id", "item_price", "item_cnt_day")
NAME_ROWS = list(enumerate(EDGE_CASE_NAMES))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_names_are_read_verbatim_in_any_column_order(spark, tmp_path, line_end):
    rows = [(name, category_id) for category_id, name in NAME_ROWS]
    path = write_csv(
        tmp_path / "names.csv",
        ("item_category_name", "item_category_id"),
        rows,
        line_end,
    )
    actual = readers.read_table(spark, path, schema.CATEGORIES_SCHEMA, multiline=True)
    assert collect_sorted_rows(actual, *schema.CATEGORIES_SCHEMA) == NAME_ROWS


def test_names_are_written_as_standard_csv(spark, tmp_path):
    assert writers.write_table(
        table(spark, schema.CATEGORIES_SCHEMA, NAME_ROWS), tmp_path
    ) == len(EDGE_CASE_NAMES)
    assert [name for _, name in read_csv_parts(tmp_path)[1]] == EDGE_CASE_NAMES


def test_multiline_values_are_read_from_multiple_part_files(spark, tmp_path):
    writers.write_table(
        table(spark, schema.CATEGORIES_SCHEMA, NAME_ROWS).repartition(6), tmp_path
    )
    assert (
        collect_sorted_rows(
            readers.read_table(
                spark, tmp_path, schema.CATEGORIES_SCHEMA, multiline=True
            )
        )
        == NAME_ROWS
    )


@pytest.mark.parametrize("file_format", writers.FILE_FORMATS)
def test_sales_write_read_round_trip(spark, tmp_path, file_format):
    raw = raw_sales(
        spark,
        [
            (
                " 2015",
                2**62,
                None,
                0.1 + 0.2,
                1e-7,
                datetime(2015, 10, 18, 0, 0, 0, 123456),
            ),
            (None,),
        ],
    )
    writers.write_table(raw, tmp_path, file_format)
    assert collect_sorted_rows(
        readers.read_table(spark, tmp_path, schema.SALES_SCHEMA)
    ) == collect_sorted_rows(raw)


def test_third_party_csv_conventions_and_extra_columns_are_accepted(spark, tmp_path):
    header = ("\ufeffdate", *SALES_HEADER[1:], "till.no")
    path = write_csv(
        tmp_path / "sales.csv",
        header,
        [("02.01.2013", "7.0", "NA", "null", "-inf", "007")],
        "\r\n",
    )
    sales = readers.read_sales(spark, path)
    assert sales.columns == ["sale_date", *header[1:]]
    assert collect_sorted_rows(sales) == [
        ("02.01.2013", 7, None, None, float("-inf"), "007")
    ]


def test_read_fails_on_malformed_number(spark, tmp_path):
    path = write_csv(
        tmp_path / "sales.csv", SALES_HEADER, [("2013-01-02", "7.5", 1, 1, 1)]
    )
    with pytest.raises(Exception, match="shop_id must be a bigint but is: 7.5"):
        readers.read_sales(spark, path).collect()


@pytest.mark.parametrize(
    ("column", "condition"),
    [("*", "true"), ("count(*)", "true"), ("shop_id", "sale_date > '3'")],
)
def test_unquoted_decimal_comma_is_rejected_regardless_of_projection_or_filter(
    spark, tmp_path, column, condition
):
    path = write_csv(
        tmp_path / "sales.csv", SALES_HEADER, [("2013-01-02", 7, 1, 3, 50, 1)]
    )
    with pytest.raises(Exception, match="MALFORMED"):
        readers.read_sales(spark, path).where(condition).selectExpr(column).collect()


@pytest.mark.parametrize("line_ends", [("\n", "\r\n"), ("\r\n", "\n")])
def test_part_files_may_have_different_line_endings(spark, tmp_path, line_ends):
    rows = [(1, "the longer\nname"), (2, "short")]
    for row, line_end in zip(rows, line_ends, strict=True):
        write_csv(
            tmp_path / f"{row[0]}.csv", list(schema.CATEGORIES_SCHEMA), [row], line_end
        )
    assert (
        collect_sorted_rows(
            readers.read_table(
                spark, tmp_path, schema.CATEGORIES_SCHEMA, multiline=True
            )
        )
        == rows
    )


def test_error_names_the_missing_column(spark, tmp_path):
    with pytest.raises(ValueError, match="item_cnt_day"):
        readers.read_sales(
            spark, write_csv(tmp_path / "sales.csv", SALES_HEADER[:-1], [])
        )


def test_part_files_with_different_column_orders_are_rejected(spark, tmp_path):
    write_csv(tmp_path / "a.csv", ("ID", "shop_id", "item_id"), [(0, 1, 2)])
    write_csv(tmp_path / "b.csv", ("ID", "item_id", "shop_id"), [(1, 2, 1)])
    with pytest.raises(Exception, match="header does not conform"):
        readers.read_table(spark, tmp_path, schema.GRID_SCHEMA).collect()


def test_large_file_is_split_into_partitions_despite_unescaped_quotes(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    path = tmp_path / "sales.csv"
    lines = (f'2013-01-02,1,{item},1,1,12" disc' for item in range(1000))
    path.write_text("\n".join([",".join([*SALES_HEADER, "note"]), *lines]))
    sales = readers.read_sales(spark, path)
    assert sales.selectExpr("spark_partition_id()").distinct().count() > 5
    assert collect_sorted_rows(sales, "item_id") == list(zip(range(1000)))


@pytest.mark.parametrize("n_parts", [None, 1, 3])
def test_submission_is_sorted_by_id(spark, tmp_path, n_parts):
    predictions = spark.range(50).selectExpr(
        "id * 7 % 50 AS grid_id", "0.5d AS prediction"
    )
    writers.write_submission(predictions, tmp_path, n_parts=n_parts)
    assert read_csv_parts(tmp_path) == (
        ["ID", "item_cnt_month"],
        [[str(grid_id), "0.5"] for grid_id in range(50)],
    )
    assert n_parts in (None, len(list(tmp_path.glob("part-*"))))


@pytest.mark.parametrize("name", ["notes.txt", ".hidden", "_drafts", "year=2015"])
def test_write_refuses_to_overwrite_unrelated_files(grid, tmp_path, name):
    unrelated_file = tmp_path / name
    unrelated_file.write_text("keep me")
    for target in (tmp_path, unrelated_file):
        with pytest.raises(FileExistsError):
            writers.write_table(grid, target)
    assert unrelated_file.read_text() == "keep me"


def test_stale_partitions_are_removed_even_in_dynamic_overwrite_mode(
    grid, tmp_path, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    writers.write_partitioned(grid, tmp_path, "shop_id")
    writers.write_partitioned(grid.where("shop_id = 1"), tmp_path, "shop_id")
    assert [folder.name for folder in tmp_path.glob("shop_id=*")] == ["shop_id=1"]


def test_publish_refuses_to_overwrite_existing_file(spark, tmp_path):
    files.publish_json(spark, tmp_path / "1.json", {"by": "first"})
    with pytest.raises(FileExistsError):
        files.publish_json(spark, tmp_path / "1.json", {"by": "second"})
    assert files.read_json(spark, tmp_path / "1.json") == {"by": "first"}


def test_materialize_writes_to_shared_folder(spark, grid):
    materialized = scratch.materialize(grid)
    assert collect_sorted_rows(materialized) == collect_sorted_rows(grid)
    assert all(
        Path(scratch.get_shared_folder(spark)).name in path
        for path in materialized.inputFiles()
    )


def test_shared_folder_must_be_configured_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
