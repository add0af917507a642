"""Readers for the tables in a corpus directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillcast import files


@dataclass(frozen=True)
class Corpus:
    """A directory that stores each table as NAME.parquet, on any file system that Spark can read."""

    spark: SparkSession
    folder: files.Location

    def documents(self) -> DataFrame:
        """Read the documents (`doc_id`, `text`, `lang` and any additional columns)."""
        return self._read("documents")

    def embeddings(self) -> DataFrame:
        """Read the embeddings (`vec_id`, `embedding` and `label`)."""
        return self._read("embeddings")

    def labels(self) -> DataFrame:
        """Read `doc_id` and `quality` (0 or 1) for the labeled subset of documents."""
        return self._read("labels")

    def benchmark(self) -> DataFrame:
        """Read the benchmark items (`item_id` and `text`) that must be excluded from training data."""
        return self._read("benchmark")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(files.join(self.folder, f"{name}.parquet"))
