"""Base class for streaming jobs that process a file source in micro-batches with exactly-once writes."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillcast import files
from tillcast.files import Location
from tillcast.sources.merged import MergedTable
from tillcast.sources.results import create_result_dataframe
from tillcast.streaming.inbox import FileStreamSource

log = logging.getLogger(__name__)

_QUARANTINED_FILES_SCHEMA = "file string, fault string, batch bigint"


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that stores its output and checkpoint in `folder` and resumes from the checkpoint on restart."""

    spark: SparkSession
    folder: Location

    def start(
        self, source: FileStreamSource, every: str | None = None
    ) -> StreamingQuery:
        """Start the query with trigger interval `every`, e.g. '5 minutes'. If unset, process available files and stop."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            valid_df, errors = source.open(batch_df)
            if errors:
                log.warning(
                    "batch %d: set aside %d files: %s", batch_id, len(errors), errors
                )
                quarantined_files = [
                    {"file": file, "fault": error, "batch": batch_id}
                    for file, error in errors.items()
                ]
                files.write_json(
                    self.spark,
                    self._path(f"set_aside/{batch_id}.json"),
                    quarantined_files,
                )
            self._take_batch(valid_df, batch_id)

        self._open()
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = source.stream().writeStream.foreachBatch(process_batch)
        return (
            writer.option("checkpointLocation", self._path("progress"))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, source: FileStreamSource) -> None:
        """Process all files that have arrived since the last run, blocking until done."""
        self.start(source).awaitTermination()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's output as of the last completed micro-batch."""

    def set_aside_files(self) -> DataFrame:
        """List each quarantined `file` with its `fault` and `batch`. Files stay in place; resend under a new name to retry."""
        if not files.exists(self.spark, self._path("set_aside")):
            return create_result_dataframe(self.spark, [], _QUARANTINED_FILES_SCHEMA)
        return self.spark.read.json(
            self._path("set_aside"), _QUARANTINED_FILES_SCHEMA, multiLine=True
        )

    def _open(self) -> None:
        """Write the job's initial state. Called on every start, before any micro-batch."""

    @abstractmethod
    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch and write its output. After a failure, this is retried with the same rows and batch ID."""

    def _path(self, name: str) -> str:
        return files.join(self.folder, name)

    def _table(
        self, name: str, combine: Callable[[DataFrame], DataFrame]
    ) -> MergedTable:
        return MergedTable(self.spark, self._path(name), combine)

    def _append_to(
        self, name: str, df: DataFrame, batch_id: int, *partition_columns: str
    ) -> None:
        """Append rows idempotently: output is partitioned by `batch`, so a retry overwrites its own partitions."""
        df = df.withColumn("batch", F.lit(batch_id).cast("bigint"))
        if not files.exists(self.spark, self._path(f"{name}_schema.json")):
            files.write_json(
                self.spark, self._path(f"{name}_schema.json"), df.schema.jsonValue()
            )
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*partition_columns, "batch").parquet(self._path(name))

    def _appended(self, name: str) -> DataFrame:
        schema = StructType.fromJson(
            files.read_json(self.spark, self._path(f"{name}_schema.json"))
        )
        return self.spark.read.schema(schema).parquet(self._path(name))
