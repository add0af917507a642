"""Storage for intermediate results in the cluster's shared folder, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillcast import files
from tillcast.sources.writers import write_partitioned

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="tillcast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def generate_output_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared folder, for when the caller specifies no output location."""
    return files.join(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def create_temp_folder(spark: SparkSession) -> str:
    """Create a temporary folder under the shared folder for the lifetime of the Spark application."""
    return files.make_temporary_folder(spark, get_shared_folder(spark), "scratch")


def materialize(rows: DataFrame, divided_by: str | None = None) -> DataFrame:
    """Write `rows` to a temporary Parquet table and read it back.

    This truncates the lineage and enables column pruning downstream. It also gives Spark accurate size
    statistics, so a join broadcasts the table only if it is actually small.

    `divided_by` names a boolean partition column, so a filter on it scans only one partition.
    """
    spark = rows.sparkSession
    table_path = files.join(create_temp_folder(spark), "rows")
    if divided_by:
        write_partitioned(
            rows, table_path, divided_by, "parquet", expected=("true", "false")
        )
    else:
        rows.write.parquet(table_path)
    return spark.read.schema(rows.schema).parquet(table_path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows`, preserving the partitioning and the row order within each partition."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for repeated reads within a `with` block, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
