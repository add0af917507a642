"""Ingestion of manually uploaded sales files. Each file has its own header and is stored as one row of `csv_text`."""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillcast.files import Location
from tillcast.functions.columns import compute_once
from tillcast.functions.csv_text import (
    split_fields,
    split_lines,
    strict_decimal,
    strict_integer,
)
from tillcast.functions.dates import parse_date
from tillcast.operators.joins import repartition_for_fanout
from tillcast.sources.writers import get_partition_path, write_partitioned

DATE_HEADER = "date"
NUMBER_PARSERS = {
    "shop_id": strict_integer,
    "item_id": strict_integer,
    "item_price": strict_decimal,
    "item_cnt_day": strict_decimal,
}
REQUIRED_HEADERS = (DATE_HEADER, *NUMBER_PARSERS)
VALUE_COLUMNS = ("sale_date", *NUMBER_PARSERS)
PARSE_STATUSES = ("bad_header", "bad_shape", "bad_date", "bad_number", "ok")
LINES_PER_CHUNK = 2_000


def _split_into_chunks(uploads_df: DataFrame, lines_per_chunk: int) -> DataFrame:
    """Split each file's data lines into chunks and repartition them, so large files are processed in parallel."""

    def build_chunk(line_no: Column) -> Column:
        return F.struct(
            line_no.alias("first_line_no"),
            F.slice("lines", line_no, lines_per_chunk).alias("lines"),
        )

    chunk_array = F.transform(
        F.sequence(
            F.lit(2), F.greatest(F.size("lines"), F.lit(2)), F.lit(lines_per_chunk)
        ),
        build_chunk,
    )
    chunks_df = (
        uploads_df.where(F.col("csv_text").isNotNull())
        .select("upload_id", split_lines(F.col("csv_text")).alias("lines"))
        .select(
            "upload_id",
            F.col("lines")[0].alias("header_line"),
            chunk_array.alias("runs"),
        )
        .select("upload_id", "header_line", F.inline_outer("runs"))
    )
    header = F.when(F.col("header_line") != "", split_fields(F.col("header_line")))
    return repartition_for_fanout(chunks_df, "upload_id", "first_line_no").withColumn(
        "header", compute_once(header)
    )


def _explode_lines(chunks_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode chunks into non-empty lines. `fields` is null unless the field count matches the header's."""
    exploded_lines = F.posexplode_outer("lines").alias("offset", "line")
    return (
        chunks_df.withColumn("n_columns", F.array_size("header"))
        .select(
            "upload_id", "first_line_no", "n_columns", *passthrough_cols, exploded_lines
        )
        .where(F.col("line") != "")
        .withColumn(
            "line_no", (F.col("first_line_no") + F.col("offset")).cast("bigint")
        )
        .withColumn("fields", compute_once(split_fields(F.col("line"))))
        .withColumn(
            "fields",
            F.when(F.array_size("fields") == F.col("n_columns"), F.col("fields")),
        )
    )


def _get_field(name: str) -> Column:
    return F.get("fields", F.col("places")[name])


def parse_uploads(
    uploads_df: DataFrame, lines_per_chunk: int = LINES_PER_CHUNK
) -> DataFrame:
    """Parse each non-empty data line into a row with its raw text, `status` and, if 'ok', its VALUE_COLUMNS.

    The status is the first of PARSE_STATUSES that applies. Columns are matched by name, whitespace is not trimmed,
    and an empty numeric field is null rather than an error. Malformed files never fail the job.
    """
    header_checks = (
        F.size("header") - F.size(F.array_remove("header", name)) == 1
        for name in REQUIRED_HEADERS
    )
    column_indices = F.struct(
        *(
            (F.array_position("header", name) - 1).cast("int").alias(name)
            for name in REQUIRED_HEADERS
        )
    )
    chunks_df = _split_into_chunks(uploads_df, lines_per_chunk).withColumn(
        "places", F.when(reduce(and_, header_checks), column_indices)
    )

    numeric_cols = {
        name: parse(_get_field(name)) for name, parse in NUMBER_PARSERS.items()
    }
    status = (
        F.when(F.col("places").isNull(), "bad_header")
        .when(F.col("fields").isNull(), "bad_shape")
        .when(F.col("sale_date").isNull(), "bad_date")
        .when(
            reduce(
                or_,
                (
                    F.col(name).isNull() & (_get_field(name) != "")
                    for name in numeric_cols
                ),
            ),
            "bad_number",
        )
        .otherwise("ok")
    )
    validated_cols = (
        F.when(F.col("status") == "ok", F.col(name)).alias(name)
        for name in VALUE_COLUMNS
    )
    return (
        _explode_lines(chunks_df, "places")
        .withColumns({"sale_date": parse_date(_get_field(DATE_HEADER)), **numeric_cols})
        .withColumn("status", status)
        .select("upload_id", "line_no", "status", *validated_cols, "line")
    )


def load_uploads(uploads_df: DataFrame, folder: Location) -> dict[str, int]:
    """Write valid lines as typed sales and quarantine the rest in a single pass. Return line counts by status."""
    is_ok = F.col("status") == "ok"
    observation = Observation()
    lines_df = (
        parse_uploads(uploads_df)
        .observe(
            observation,
            *(
                F.count_if(F.col("status") == status).alias(status)
                for status in PARSE_STATUSES
            ),
        )
        .withColumn("line", F.when(~is_ok, F.col("line")))
        .withColumn("table", F.when(is_ok, "sales").otherwise("quarantine"))
    )
    write_partitioned(
        lines_df, folder, "table", "parquet", expected=("sales", "quarantine")
    )
    return observation.get


def read_loaded_sales(spark: SparkSession, folder: Location) -> DataFrame:
    """Read the typed sales written by `load_uploads`, each with its upload ID and line number."""
    return spark.read.parquet(get_partition_path(folder, "table", "sales")).drop("line")


def read_quarantine(spark: SparkSession, folder: Location) -> DataFrame:
    """Read the lines rejected by `load_uploads`, with their raw text and the rejection reason in `status`."""
    return spark.read.parquet(get_partition_path(folder, "table", "quarantine")).drop(
        *VALUE_COLUMNS
    )


def infer_schemas(
    uploads_df: DataFrame, lines_per_chunk: int = LINES_PER_CHUNK
) -> DataFrame:
    """Infer the narrowest type of each column in each file, using all lines that match the header's field count.

    This shows where schema inference would give the same column different types across files.
    """
    chunks_df = _split_into_chunks(uploads_df, lines_per_chunk).where(
        F.col("header").isNotNull()
    )
    # Prepend the header to each chunk so that columns with no data are still listed. It is excluded from the counts.
    lines_df = _explode_lines(
        chunks_df.withColumn("lines", F.array_prepend("lines", F.col("header_line"))),
        "header",
    )
    field = F.when(F.col("offset") > 0, F.col("named.fields"))
    value = F.nullif(field, F.lit(""))
    inferred_type = (
        F.when(F.col("n_values") == 0, "empty")
        .when(F.col("n_integers") == F.col("n_values"), "bigint")
        .when(F.col("n_decimals") == F.col("n_values"), "double")
        .otherwise("string")
    )
    return (
        lines_df.select(
            "upload_id",
            "offset",
            F.posexplode(F.arrays_zip("header", "fields")).alias("place", "named"),
        )
        .withColumns(
            {
                "column_no": (F.col("place") + 1).cast("bigint"),
                "column_name": F.col("named.header"),
            }
        )
        .groupBy("upload_id", "column_no", "column_name")
        .agg(
            F.count(value).alias("n_values"),
            F.count_if(field == "").alias("n_missing"),
            F.count(strict_integer(value)).alias("n_integers"),
            F.count(strict_decimal(value)).alias("n_decimals"),
        )
        .select(
            "upload_id",
            "column_no",
            "column_name",
            inferred_type.alias("inferred_type"),
            "n_values",
            "n_missing",
        )
    )
