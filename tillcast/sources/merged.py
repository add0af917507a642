"""Incremental aggregates in Parquet, where the cost of an append depends on the batch size, not the table size.

Each batch is written to its own folder, and the folders are merged on read and periodically compacted into one.
A folder becomes visible only once a small versioned manifest lists it, so updates are atomic and an interrupted
update is safe to retry. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillcast import files


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    # Committed batch IDs as inclusive [first, last] ranges, which stay compact however long a stream runs.
    deliveries: list[list[int]] = field(default_factory=list)

    def holds(self, batch_id: int) -> bool:
        return any(first <= batch_id <= last for first, last in self.deliveries)

    def deliveries_with(self, batch_id: int) -> list[list[int]]:
        if self.deliveries and self.deliveries[-1][1] == batch_id - 1:
            return [*self.deliveries[:-1], [self.deliveries[-1][0], batch_id]]
        return [*self.deliveries, [batch_id, batch_id]]


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table in `folder`. `combine` reduces rows to one per key and must accept its own output."""

    spark: SparkSession
    folder: files.Location
    combine: Callable[[DataFrame], DataFrame]
    deliveries_per_compaction: int = 32

    def read(self) -> DataFrame:
        """Return the latest committed snapshot, with one row per key. Later updates do not affect the result."""
        return self.combine(self.uncombined())

    def uncombined(self) -> DataFrame:
        """Return the unmerged rows, so callers can filter to a few keys before merging."""
        manifest = self._current()
        if manifest.schema is None:
            raise FileNotFoundError(f"no table has been published in {self.folder}")
        reader = self.spark.read.schema(StructType.fromJson(manifest.schema))
        return reader.parquet(*map(self._data_folder, manifest.folders))

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch idempotently, skipping it if `batch_id` is already committed."""
        manifest = self._current()
        if manifest.holds(batch_id):
            return
        self._publish(
            replace(manifest, deliveries=manifest.deliveries_with(batch_id)), df
        )
        if len(manifest.folders) >= self.deliveries_per_compaction:
            self._publish(replace(self._current(), folders=[]), self.read())

    def superseded_folders(self) -> list[str]:
        """List the data folders not referenced by the current manifest, for a retention job to delete.

        They are left in place because readers of older snapshots, or an in-progress update, may still need them.
        """
        folder_names = files.entry_names(self.spark, files.join(self.folder, "data"))
        return sorted(
            map(self._data_folder, set(folder_names) - set(self._current().folders))
        )

    def _data_folder(self, folder_name: str) -> str:
        return files.join(self.folder, "data", folder_name)

    def _manifest_file(self, version: int) -> str:
        return files.join(self.folder, "versions", f"{version:08}.json")

    def _current(self) -> _Manifest:
        version = files.count_entries(
            self.spark, files.join(self.folder, "versions"), "*.json"
        )
        return (
            _Manifest(**files.read_json(self.spark, self._manifest_file(version)))
            if version
            else _Manifest()
        )

    def _publish(self, base_manifest: _Manifest, df: DataFrame) -> None:
        """Write `df` to a new folder and commit a manifest that adds it to the folders in `base_manifest`."""
        version = base_manifest.version + 1
        folder_name = f"{version:08}-{uuid.uuid4().hex}"
        df.write.parquet(self._data_folder(folder_name))
        manifest = _Manifest(
            version,
            df.schema.jsonValue(),
            [*base_manifest.folders, folder_name],
            base_manifest.deliveries,
        )
        files.publish_json(self.spark, self._manifest_file(version), asdict(manifest))
