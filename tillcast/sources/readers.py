"""Readers for source and intermediate data, as a single file or a folder of part files. Columns are matched by name.

The CSV parsing mode depends on the table, never on its size. Sales, grids and submissions have one record per line, so
their files are splittable across tasks. Tables with name columns are `multiline`: quoted fields may contain line
breaks, so each file must be read by a single task. Supply large multiline tables as many part files.
"""

import csv
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast import files, schema
from tillcast.files import Location
from tillcast.functions.columns import let
from tillcast.operators.catalog import Catalog
from tillcast.schema import TableSchema, quoted

# File names in a source folder, and the source headers that differ from our column names.
SALES_FILE = "sales_train.csv"
ITEMS_FILE = "items.csv"
CATEGORIES_FILE = "item_categories.csv"
GRID_FILE = "test.csv"
SOURCE_HEADERS = {"sale_date": "date", "grid_id": "ID"}

# Embedded quotes are escaped by doubling. The read fails on an unexpected header or a line whose field count differs
# from the header's. Column pruning is disabled because the parser would otherwise skip the field count check.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "enforceSchema": False,
    "mode": "FAILFAST",
    "columnPruning": False,
}
# Lowercase markers that other tools use for a missing number.
NULL_MARKERS = ("na", "n/a", "#n/a", "<na>", "null")


def is_parquet(spark: SparkSession, location: Location) -> bool:
    """Return whether a file or folder of part files is Parquet rather than CSV."""
    return (
        str(location).endswith(".parquet")
        or files.count_entries(spark, location, "*.parquet") > 0
    )


def _read_csv_as_strings(
    spark: SparkSession, location: Location, multiline: bool
) -> DataFrame:
    lines_df = spark.read.text(str(location), lineSep="\n" if multiline else None)
    header_row = lines_df.where(F.col("value").rlike(r"\S")).first()
    if header_row is None:
        raise ValueError(f"{location} has no header")
    options = CSV_OPTIONS | {"multiLine": multiline}
    # When the parser auto-detects CRLF, it also normalizes it to LF inside quoted names. Set the separator
    # explicitly, unless another file's header has a different line ending.
    if (
        header_row.value.endswith("\r")
        and lines_df.where(F.col("value") == header_row.value[:-1]).isEmpty()
    ):
        options["lineSep"] = "\r\n"
    [header] = csv.reader([header_row.value])
    df = (
        spark.read.schema(schema.to_ddl(dict.fromkeys(header, "string")))
        .options(**options)
        .csv(str(location))
    )
    # The generator blocks filter pushdown into the parser, which would silently drop malformed lines.
    return df.select(F.inline(F.array(F.struct(*map(quoted, df.columns)))))


def read_raw_table(
    spark: SparkSession, location: Location, multiline: bool = False
) -> DataFrame:
    """Read CSV or Parquet with its original column names. All CSV columns are read as strings."""
    if is_parquet(spark, location):
        return spark.read.parquet(str(location))
    return _read_csv_as_strings(spark, location, multiline)


def column_names(headers: Sequence[str], table_schema: TableSchema) -> list[str]:
    """Map source system headers to their names in `table_schema`, leaving other headers unchanged."""
    renames = {
        header: name
        for name, header in SOURCE_HEADERS.items()
        if name in table_schema and name not in headers
    }
    return [renames.get(header, header) for header in headers]


def parse_field(raw_value: Column, sql_type: str) -> Column:
    """Cast a string field to `sql_type`, returning null if it cannot be parsed."""
    # Tools without nullable integers write an ID column that contains nulls as 1.0, 2.0 and so on.
    return F.coalesce(
        raw_value.try_cast(sql_type),
        F.regexp_replace(raw_value, r"\.0*\z", "").try_cast(sql_type),
    )


def is_present(raw_value: Column) -> Column:
    """Return whether a field is neither null nor one of the NULL_MARKERS."""
    return raw_value.isNotNull() & ~F.lower(raw_value).isin(*NULL_MARKERS)


def apply_schema(
    df: DataFrame, table_schema: TableSchema, optional: Collection[str] = ()
) -> DataFrame:
    """Rename and cast columns to match `table_schema`, preserving extra columns and column order.

    A string that cannot be parsed and is not a null marker fails the job.
    """
    df = df.toDF(*column_names(df.columns, table_schema))
    dtypes = dict(df.dtypes)
    if missing_cols := [
        name for name in table_schema if name not in dtypes and name not in optional
    ]:
        raise ValueError(f"a table with the columns {df.columns} lacks {missing_cols}")

    def cast_column(name: str, sql_type: str) -> Column:
        column = F.col(quoted(name))
        if dtypes[name] != "string":
            return column.cast(sql_type)

        def parse_or_raise(raw_value: Column) -> Column:
            parse_error = F.raise_error(
                F.concat(F.lit(f"{name} must be a {sql_type} but is: "), raw_value)
            )
            return F.coalesce(
                parse_field(raw_value, sql_type),
                F.when(is_present(raw_value), parse_error),
            )

        # `let` keeps the rare fallback out of the generated code, which would otherwise be too large to JIT-compile.
        return F.coalesce(column.try_cast(sql_type), let(column, parse_or_raise))

    return df.withColumns(
        {
            name: cast_column(name, dtype)
            for name, dtype in table_schema.items()
            if dtypes.get(name, dtype) != dtype
        }
    )


def read_table(
    spark: SparkSession,
    location: Location,
    table_schema: TableSchema,
    optional: Collection[str] = (),
    multiline: bool = False,
) -> DataFrame:
    """Read CSV or Parquet and apply `table_schema`. Columns may be in any order, and extra columns are kept."""
    return apply_schema(
        read_raw_table(spark, location, multiline), table_schema, optional
    )


def apply_sales_schema(df: DataFrame) -> DataFrame:
    """Apply the daily sales schema to a raw table. Columns that no forecast uses are left unchanged."""
    table_schema = {
        name: sql_type
        for name, sql_type in schema.SALES_SCHEMA.items()
        if name != "loaded_at"
    }
    return apply_schema(df, table_schema, optional=["row_seq"])


def read_sales(
    spark: SparkSession, location: Location, multiline: bool = False
) -> DataFrame:
    """Read daily sales records from source files or a split folder."""
    return apply_sales_schema(read_raw_table(spark, location, multiline))


def read_catalog(spark: SparkSession, source_folder: Location) -> Catalog:
    """Read the item and category files from a source folder, preserving name values exactly."""
    return Catalog(
        read_table(
            spark,
            files.join(source_folder, ITEMS_FILE),
            schema.ITEMS_SCHEMA,
            multiline=True,
        ),
        read_table(
            spark,
            files.join(source_folder, CATEGORIES_FILE),
            schema.CATEGORIES_SCHEMA,
            multiline=True,
        ),
    )


def read_grid(spark: SparkSession, source_folder: Location) -> DataFrame:
    """Read the forecast grid from a source folder."""
    return read_table(
        spark, files.join(source_folder, GRID_FILE), schema.GRID_SCHEMA
    ).select(*schema.GRID_SCHEMA)


def read_features(spark: SparkSession, folder: Location) -> DataFrame:
    """Read a folder of monthly features. The label and name columns are optional, as the forecast month lacks them."""
    optional = (schema.COUNT_COL, "item_name", "item_category_name")
    return read_table(spark, folder, schema.FEATURES_SCHEMA, optional, multiline=True)


def read_submission(spark: SparkSession, location: Location) -> DataFrame:
    """Read a submission as `grid_id` and the submitted count."""
    return read_table(spark, location, schema.SUBMISSION_SCHEMA)
