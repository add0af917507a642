"""Writers that save a job's output as a folder of part files, overwriting its previous output."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from tillcast import files, schema
from tillcast.files import Location
from tillcast.sources.readers import SOURCE_HEADERS

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    # Compressed and multiline files are not splittable, so each must be small enough for a single task to read.
    "maxRecordsPerFile": 2_000_000,
}
_FORMAT_OPTIONS = {
    "csv": _CSV_OPTIONS,
    "csv.gz": _CSV_OPTIONS
    | {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"},
    "parquet": {},
}
FILE_FORMATS = tuple(_FORMAT_OPTIONS)
# Entries left by a complete or partial Spark write, excluding partition subfolders.
_OUTPUT_FILE_PATTERNS = (
    "part-*",
    ".part-*",
    "_SUCCESS",
    "._SUCCESS.crc",
    "_temporary",
    ".spark-staging-*",
    "__magic*",
)
_CONCURRENT_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
# Limits memory use, since each open Parquet file buffers a row group.
_MAX_CONCURRENT_WRITERS = 8


def _create_overwrite_writer(
    rows: DataFrame, folder: Location, file_format: str, *extra_patterns: str
) -> DataFrameWriter:
    """Create an overwrite-mode writer after verifying that the folder contains only Spark output."""
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"the file format must be one of {FILE_FORMATS}: {file_format!r}"
        )
    files.require_replaceable(
        rows.sparkSession, folder, _OUTPUT_FILE_PATTERNS + extra_patterns
    )
    writer = rows.write.format(file_format.removesuffix(".gz")).options(
        **_FORMAT_OPTIONS[file_format]
    )
    return (
        writer.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("path", str(folder))
    )


def write_table(rows: DataFrame, folder: Location, file_format: str = "csv") -> int:
    """Write `rows` and return the row count. Any sort order is preserved across part files in file name order."""
    observation = Observation()
    _create_overwrite_writer(
        rows.observe(observation, F.count(F.lit(1)).alias("n_rows")),
        folder,
        file_format,
    ).save()
    return observation.get["n_rows"]


def get_partition_path(folder: Location, partition_col: str, value: object) -> str:
    """Return the path that `write_partitioned` uses for a partition value."""
    return files.join(folder, f"{partition_col}={value}")


def write_empty_folder(spark: SparkSession, folder: Location) -> None:
    """Create an empty folder, replacing any previous `write_table` output."""
    empty_df = spark.range(0).withColumn("part", F.col("id"))
    writer = _create_overwrite_writer(empty_df, folder, "csv").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.partitionBy("part").save()


@contextmanager
def _concurrent_output_writers(spark: SparkSession, n_files: int) -> Iterator[None]:
    """Temporarily let each task write a few files concurrently, to avoid sorting by partition and spilling.

    A limit already set on the session is left unchanged. A task falls back to sorting as soon as it reaches the limit.
    """
    if (
        not 0 < n_files < _MAX_CONCURRENT_WRITERS
        or spark.conf.get(_CONCURRENT_WRITERS_CONF, None) is not None
    ):
        yield
        return
    spark.conf.set(_CONCURRENT_WRITERS_CONF, n_files + 1)
    try:
        yield
    finally:
        spark.conf.unset(_CONCURRENT_WRITERS_CONF)


def write_partitioned(
    rows: DataFrame,
    folder: Location,
    partition_col: str,
    file_format: str = "csv",
    expected: Sequence[str] = (),
    shown_as: str | None = None,
) -> None:
    """Write `rows` partitioned by `partition_col` in a single pass, creating `expected` partitions even if empty.

    `shown_as` replaces the column name in partition paths, for when a data column of that name must be kept.
    """
    spark, shown_as = rows.sparkSession, shown_as or partition_col
    with _concurrent_output_writers(spark, len(expected)):
        _create_overwrite_writer(
            rows, folder, file_format, f"{partition_col}=*", f"{shown_as}=*"
        ).partitionBy(partition_col).save()
    if shown_as != partition_col:
        for name in files.entry_names(spark, folder, f"{partition_col}=*"):
            files.rename(
                spark,
                files.join(folder, name),
                files.join(folder, shown_as + name.removeprefix(partition_col)),
            )
    for partition_path in (
        get_partition_path(folder, shown_as, value) for value in expected
    ):
        if not files.exists(spark, partition_path):
            _create_overwrite_writer(
                rows.drop(partition_col).limit(0), partition_path, file_format
            ).save()


def write_grid(grid_df: DataFrame, folder: Location) -> int:
    """Write a grid as CSV with the header ID,shop_id,item_id."""
    return write_table(
        grid_df.select(*schema.GRID_SCHEMA).withColumnsRenamed(SOURCE_HEADERS), folder
    )


def write_submission(
    rows: DataFrame,
    folder: Location,
    value_col: str = "prediction",
    n_parts: int | None = None,
) -> int:
    """Write each grid row's `value_col` as CSV with the header ID,item_cnt_month, sorted by ID.

    Spark chooses the number of part files based on the grid size unless `n_parts` is set.
    """
    rows = rows.select("grid_id", F.col(value_col).alias(schema.COUNT_COL))
    if n_parts:
        sorted_df = rows.repartitionByRange(n_parts, "grid_id").sortWithinPartitions(
            "grid_id"
        )
    else:
        sorted_df = rows.orderBy("grid_id")
    return write_table(sorted_df.withColumnsRenamed(SOURCE_HEADERS), folder)
