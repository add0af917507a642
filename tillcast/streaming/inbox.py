"""Streaming source for a landing directory that may contain invalid files."""

import csv
import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast import schema
from tillcast.files import Location
from tillcast.scratch import materialize
from tillcast.sources.readers import CSV_OPTIONS, column_names, is_present, parse_field

_FILE, _FAULT = "_file", "_fault"


@dataclass(frozen=True)
class FileStreamSource:
    """Streams Parquet or CSV files with the schema given by `layout`.

    CSV columns are matched by header name, in any order, with one record per line. A file with a missing column,
    a line with the wrong number of fields or a malformed value is quarantined in full.
    """

    spark: SparkSession
    folder: Location
    layout: schema.TableSchema = field(default_factory=lambda: schema.SALES_SCHEMA)
    file_format: str = "parquet"
    files_per_batch: int = 1000

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame whose micro-batches should be passed to `open`. For CSV it holds only file paths."""
        reader = self.spark.readStream.option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        if self.file_format == "csv":
            binary_file_schema = (
                "path string, modificationTime timestamp, length long, content binary"
            )
            return reader.load(
                str(self.folder), "binaryFile", binary_file_schema
            ).select("path")
        return reader.load(
            str(self.folder), self.file_format, schema.to_ddl(self.layout)
        )

    def open(self, batch_df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
        """Return a micro-batch's rows and a mapping of quarantined file names to error messages."""
        if self.file_format != "csv":
            return batch_df, {}
        parsed_dfs, errors = [], {}
        # Deduplicate paths: Spark lists some files twice if another file in the batch has brackets in its name.
        for header, paths in self._by_header(
            sorted({path for (path,) in batch_df.collect()})
        ).items():
            header_cols = column_names(header, self.layout)
            if invalid_cols := [
                name for name in self.layout if header_cols.count(name) != 1
            ]:
                errors |= dict.fromkeys(
                    map(_get_file_name, paths),
                    f"the header must name each of {invalid_cols} once",
                )
            else:
                parsed_dfs.append(self._parsed(paths, header_cols))
        if not parsed_dfs:
            return self.spark.read.schema(schema.to_ddl(self.layout)).parquet(), errors
        combined_df = materialize(reduce(DataFrame.union, parsed_dfs))
        errors |= dict(
            combined_df.dropna(subset=[_FAULT])
            .groupBy(_FILE)
            .agg(F.min(_FAULT))
            .collect()
        )
        return (
            combined_df.where(~F.col(_FILE).isin(list(errors))).drop(_FILE, _FAULT),
            errors,
        )

    def _by_header(self, paths: list[str]) -> dict[tuple[str, ...], list[str]]:
        """Group paths by CSV header, taken from each file's first non-blank line."""
        lines_df = self.spark.read.text([*map(_escape_glob, paths)]).where(
            "_metadata.file_block_start = 0"
        )
        numbered_df = lines_df.where(F.col("value").rlike(r"\S")).select(
            _source_file_name(), "value", F.monotonically_increasing_id()
        )
        header_lines = dict(
            numbered_df.toDF("file", "line", "no")
            .groupBy("file")
            .agg(F.min_by("line", "no"))
            .collect()
        )
        paths_by_header = defaultdict(list)
        for path in paths:
            [header] = csv.reader(
                [header_lines.get(_get_file_name(path), "")[: csv.field_size_limit()]]
            )
            paths_by_header[tuple(header)].append(path)
        return paths_by_header

    def _parsed(self, paths: list[str], header_cols: list[str]) -> DataFrame:
        """Parse CSV files that share a header into typed rows, each with its source file name and any parse error."""
        raw_schema = schema.to_ddl(
            dict.fromkeys([*map(str, range(len(header_cols))), "malformed"], "string")
        )
        permissive_options = {
            "enforceSchema": True,
            "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": "malformed",
        }
        raw_df = (
            self.spark.read.schema(raw_schema)
            .options(**CSV_OPTIONS | permissive_options)
            .csv([*map(_escape_glob, paths)])
        )
        raw_cols = {name: F.col(str(header_cols.index(name))) for name in self.layout}
        parsed_cols = {
            name: parse_field(raw_cols[name], sql_type)
            for name, sql_type in self.layout.items()
        }
        parse_error = F.coalesce(
            F.when(
                F.col("malformed").isNotNull(),
                "a line has more or fewer fields than the header",
            ),
            *(
                F.when(
                    is_present(raw_cols[name]) & parsed_cols[name].isNull(),
                    f"{name} is malformed",
                )
                for name in self.layout
            ),
        )
        return raw_df.select(
            *(col.alias(name) for name, col in parsed_cols.items()),
            _source_file_name(),
            parse_error.alias(_FAULT),
        )


def _get_file_name(path: str) -> str:
    return path.rpartition("/")[2]


def _source_file_name() -> Column:
    """Return a row's source file name, decoded because Spark reports it percent-encoded."""
    return F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    ).alias(_FILE)


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters. Spark treats paths as globs, but incoming file names may contain literal brackets."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)
