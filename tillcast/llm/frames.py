"""DataFrame helpers shared by the corpus operators, implemented with built-in Spark functions only."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tillcast.functions.columns import unique_column_name
from tillcast.scratch import materialize

DOCUMENT_KEY = "struct<doc_id: bigint, text_hash: bigint>"
SPANS = "array<struct<start: bigint, end: bigint>>"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def document_key() -> Column:
    """Build a document key that tolerates null or duplicate ids. Only rows with the same id and text share a key."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def stage(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared scratch directory and let Spark clean up shuffle files that are no longer needed."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def stage_and_count(df: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Like `stage`, but also return the number of written rows that satisfy `condition`."""
    observation = Observation()
    return (
        stage(df.observe(observation, F.count_if(condition).alias("n"))),
        observation.get["n"],
    )


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def tile_number(group: str, left_col: str, right_col: str) -> Column:
    """Assign consecutive ids to the unordered pairs of a group's partitions, starting from a hash of the group."""
    low = F.least(left_col, right_col)
    high = F.greatest(left_col, right_col)
    return F.shiftright(F.xxhash64(group), 1) + F.shiftright(high * (high + 1), 1) + low


def skew_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a lookup table with one row per key.

    Adaptive query execution splits a hot key across tasks only if both sides come directly from a shuffle. The
    extra hash key forces that shuffle even when the lookup table has just been grouped by the same keys.
    """
    left, right = (side.withColumn("_key_hash", F.hash(*keys)) for side in (df, lookup))
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")


def shuffle_hash_join(
    texts: DataFrame, results: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join wide rows to a narrow results table with a shuffle hash join, to avoid sorting the texts.

    Results are never broadcast: they grow with the corpus, and compress so well that file size underestimates them.
    """
    return texts.join(results.hint("shuffle_hash"), list(keys), how)


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each field of `struct_expr` as a top-level column, replacing any column with the same name."""
    temp_col = unique_column_name(df, "_result")
    df = df.withColumn(temp_col, struct_expr)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join `results`, which must have at most one row per document `key`. Unmatched documents get nulls."""
    key_col = unique_column_name(docs, "_key")
    docs = docs.withColumn(key_col, document_key()).drop(*results.drop("key").columns)
    return shuffle_hash_join(
        docs, results.withColumnRenamed("key", key_col), [key_col], "left"
    ).drop(key_col)


def merge_spans(spans: DataFrame, name: str) -> DataFrame:
    """Merge overlapping or adjacent [`start`, `end`) spans and collect them into a sorted array per document `key`."""
    window = Window.partitionBy("key").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", F.col("start") > previous_max_end)
        .withColumn("run", F.count_if("after_gap").over(window))
        .groupBy("key", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("span")).alias(name))
    )


def spans_or_empty(spans_col: str) -> Column:
    """Replace a null span array with an empty one."""
    return F.coalesce(spans_col, F.array().cast(SPANS))


def covered_length(spans_col: str) -> Column:
    """Return the total length of an array of disjoint spans."""
    return F.aggregate(
        spans_col,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def gaps_between(spans: Column, length: Column) -> Column:
    """Return the ranges of [0, length) before, between and after sorted disjoint spans. Some may be empty."""
    starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
    ends = F.array_append(spans["start"], length.cast("long"))
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
