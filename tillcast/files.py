"""Small-file I/O and directory listings on any Hadoop-compatible file system (HDFS, S3, local, ...)."""

import json
import os
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession

Location = str | os.PathLike


def join(folder: Location, *parts: str) -> str:
    """Join path components onto `folder`. Unlike `pathlib`, this preserves the `//` in a URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def _path(spark: SparkSession, location: Location):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))


def _resolve_path(spark: SparkSession, location: Location):
    path = _path(spark, location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _glob(spark: SparkSession, folder: Location, pattern: str):
    fs, path = _resolve_path(spark, join(folder, pattern))
    return fs.globStatus(path) or []


def exists(spark: SparkSession, location: Location) -> bool:
    fs, path = _resolve_path(spark, location)
    return fs.exists(path)


def _is_file(spark: SparkSession, location: Location) -> bool:
    fs, path = _resolve_path(spark, location)
    return fs.exists(path) and fs.getFileStatus(path).isFile()


def rename(spark: SparkSession, old: Location, new: Location) -> None:
    """Rename a file or directory. Fails if the destination exists."""
    fs, path = _resolve_path(spark, new)
    if fs.exists(path) or not fs.rename(_path(spark, old), path):
        raise FileExistsError(f"cannot rename {old}, as {new} is taken")


def make_temporary_folder(spark: SparkSession, parent: Location, prefix: str) -> str:
    """Create a directory under `parent` that is deleted when the Spark application exits."""
    folder = join(parent, f"{prefix}-{uuid.uuid4().hex}")
    fs, path = _resolve_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def count_entries(spark: SparkSession, folder: Location, pattern: str = "*") -> int:
    """Count the directory entries that match a glob, returning 0 if the directory does not exist."""
    return len(_glob(spark, folder, pattern))


def entry_names(spark: SparkSession, folder: Location, pattern: str = "*") -> list[str]:
    """Return the names of the directory entries that match a glob."""
    return [status.getPath().getName() for status in _glob(spark, folder, pattern)]


def _is_hidden(name: str) -> bool:
    return (
        name.startswith(".")
        or (name.startswith("_") and "=" not in name)
        or name.endswith("._COPYING_")
    )


def list_data_files(
    spark: SparkSession, location: Location
) -> Iterator[tuple[str, int, int]]:
    """Yield (path, size, modification time) for a file, or recursively for every file in a directory.

    Hidden entries and empty files are skipped, matching the behavior of Spark's readers.
    """
    fs, path = _resolve_path(spark, location)
    statuses = fs.listStatusIterator(path)
    while statuses.hasNext():
        status = statuses.next()
        entry_path = status.getPath().toString()
        if _is_hidden(entry_path.rpartition("/")[2]):
            continue
        if status.isDirectory():
            yield from list_data_files(spark, entry_path)
        elif size := status.getLen():
            yield entry_path, size, status.getModificationTime()


def require_replaceable(
    spark: SparkSession, folder: Location, own_entries: Sequence[str]
) -> None:
    """Raise if `folder` is a file or has entries that match none of the job's output globs.

    This prevents a mistyped path from overwriting unrelated data.
    """
    n_matching = count_entries(spark, folder, "{" + ",".join(own_entries) + "}")
    if _is_file(spark, folder) or count_entries(spark, folder) > n_matching:
        raise FileExistsError(
            f"{folder} holds something other than this job's output; name another folder"
        )


def read_json(spark: SparkSession, file: Location) -> Any:
    fs, path = _resolve_path(spark, file)
    with closing(fs.open(path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def _write_temp_json(spark: SparkSession, file: Location, content: Any) -> str:
    """Write JSON to a temporary file next to `file`, hidden from Spark's readers, and return its path."""
    text = json.dumps(content, indent=2, allow_nan=False) + "\n"
    fs, path = _resolve_path(spark, file)
    temp_path = join(
        fs.makeQualified(path).getParent().toString(), f"_{uuid.uuid4().hex}.draft"
    )
    with closing(fs.create(_path(spark, temp_path))) as stream:
        stream.write(text.encode())
    return temp_path


def write_json(spark: SparkSession, file: Location, content: Any) -> None:
    """Write or overwrite a JSON file. An existing file stays intact until the final rename replaces it."""
    temp_path = _write_temp_json(spark, file, content)
    hadoop = spark._jvm.org.apache.hadoop.fs
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    fs, path = _resolve_path(spark, file)
    context = hadoop.FileContext.getFileContext(
        fs.getUri(), spark._jsc.hadoopConfiguration()
    )
    context.rename(_path(spark, temp_path), fs.makeQualified(path), rename_options)


def publish_json(spark: SparkSession, file: Location, content: Any) -> None:
    """Create a JSON file atomically. Fails if the file exists."""
    rename(spark, _write_temp_json(spark, file, content), file)
