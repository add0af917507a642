"""Helpers for comparing query results against their reference SQL."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

TABLES = (
    "daily_sales",
    "catalog_items",
    "item_categories",
    "forecast_grid",
    "sales_uploads",
    "till_records",
)


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            conn.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(conn.sql(query))


def _flatten_table(table: pa.Table) -> pa.Table:
    columns = {}
    for name, column in zip(table.column_names, table.columns, strict=True):
        if pa.types.is_list(column.type):
            max_length = pc.max(pc.list_value_length(column)).as_py() or 0
            columns |= {
                f"{name}[{index}]": pc.list_element(column, index)
                for index in range(max_length)
            }
        else:
            columns[name] = column
    return pa.table(columns)


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by non-float columns, then by float columns cast to float32 so rounding error does not affect the order."""
    exact_keys = {
        f.name: table[f.name] for f in table.schema if not pa.types.is_floating(f.type)
    }
    float_keys = {
        f.name: table[f.name].cast(pa.float32())
        for f in table.schema
        if pa.types.is_floating(f.type)
    }
    sort_keys = pa.table(exact_keys | float_keys)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a 1e-9 tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual, expected = (
        _sort_for_comparison(_flatten_table(table)) for table in (actual, expected)
    )
    assert actual.schema.types == expected.schema.types
    for name in expected.column_names:
        if pa.types.is_floating(expected[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-9,
                err_msg=name,
            )
        else:
            assert actual[name].equals(expected[name]), name


def assert_matches_sql(df: DataFrame, query: str, data_dir: str | Path) -> None:
    assert_same_rows(df.toArrow(), run_sql(query, data_dir))
