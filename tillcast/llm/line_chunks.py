"""Corpus-wide deduplication of multi-line passages, using only Spark's built-in functions.

Content-defined chunking splits documents at the local minima of a rolling hash over their line hashes. Each boundary
depends only on the few lines around it, so a passage is chunked the same way wherever it appears.

Chunk matching removes most of a long duplicate, but misses its edges and most short passages. A second pass therefore
compares every sliding *window* of a few consecutive lines over what remains.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.columns import let, unique_column_name
from tillcast.llm.frames import (
    skew_join,
    document_key,
    gaps_between,
    shuffle_hash_join,
    merge_spans,
    spans_or_empty,
    stage,
    join_document_results,
)


def remove_repeated_chunks(
    docs: DataFrame, min_lines: int = 2, hash_lines: int = 2
) -> DataFrame:
    """Remove duplicate passages of at least `min_lines` lines from `text`, and record their spans in `removed_lines`.

    Lines end at "\\n". A chunk has at least `min_lines` lines, and `2 * min_lines - 1` on average; the rolling hash
    covers `hash_lines` lines. A window is any `min_lines` consecutive lines. A chunk or window is removed if a
    byte-identical one lies entirely before it, ordered by `doc_id` (nulls first) and position. Whitespace-only chunks
    and windows are not treated as duplicates. Null texts and texts with fewer than `min_lines` lines are unchanged.
    A text becomes empty if all its lines are removed. Rows with the same id and text are treated as one document and
    get the same result.

    A run of one line repeated `2 * min_lines` times or more keeps at most its first `min_lines` lines.
    """
    if min_lines < 2 or not 1 <= hash_lines <= 64:
        raise ValueError(
            "min_lines must be at least 2, and hash_lines between 1 and 64"
        )
    lines = F.split("text", "\n")
    texts = docs.select(document_key().alias("key"), "text")
    hashed_docs = stage(
        texts.select(
            "key", F.transform(lines, lambda line: F.xxhash64(line)).alias("hashes")
        )
    )
    chunks = stage(
        hashed_docs.select(
            "key", F.inline(_split_into_chunks(F.col("hashes"), min_lines, hash_lines))
        )
    )
    duplicate_chunks = stage(
        _find_later_duplicates(_find_duplicate_candidates(texts, chunks))
    )
    windows = stage(_remaining_windows(hashed_docs, duplicate_chunks, min_lines))
    removed_spans = stage(
        merge_spans(
            duplicate_chunks.union(
                _find_later_duplicates(_find_duplicate_candidates(texts, windows))
            ),
            "removed_lines",
        )
    )

    spans = F.col("removed_lines")
    remaining_lines = let(
        lines,
        lambda all_lines: F.transform(
            gaps_between(spans, F.size(all_lines)),
            lambda gap: _slice_by_span(all_lines, gap),
        ),
    )
    text = F.when(spans.isNull(), F.col("text")).otherwise(
        F.array_join(F.flatten(remaining_lines), "\n")
    )
    return join_document_results(docs, removed_spans).withColumns(
        {"text": text, "removed_lines": spans_or_empty("removed_lines")}
    )


def drop_repeated_chunks(
    docs: DataFrame, min_lines: int = 2, hash_lines: int = 2
) -> DataFrame:
    """Apply `remove_repeated_chunks`, keeping only the input columns and dropping rows whose text becomes blank.

    If an `n_chars` column is present, it is recomputed for rows whose text changed.
    """
    row_col = unique_column_name(docs, "_row")
    deduplicated = remove_repeated_chunks(
        docs.select(F.struct("*").alias(row_col), "doc_id", "text"),
        min_lines,
        hash_lines,
    )
    is_changed = F.size("removed_lines") > 0
    updated_row = F.col(row_col).withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField(
            "n_chars", F.when(is_changed, n_chars).otherwise(F.col(row_col)["n_chars"])
        )
    return (
        deduplicated.where(~is_changed | F.col("text").rlike(r"\S"))
        .select(updated_row.alias(row_col))
        .select(f"{row_col}.*")
    )


def _slice_by_span(values: Column, span: Column) -> Column:
    return F.slice(values, span["start"] + 1, span["end"] - span["start"])


def _rolling_hashes(hashes: Column, width: int) -> Column:
    """Compute the cyclic polynomial hash (Buzhash) of the `width` lines ending at each line."""

    def rotate_left(value: Column, bits: int) -> Column:
        return F.shiftleft(value, bits).bitwiseOR(
            F.shiftrightunsigned(value, 64 - bits)
        )

    def hash_window(line_hash: Column, index: Column) -> Column:
        preceding = (
            rotate_left(F.coalesce(F.get(hashes, index - lag), F.lit(0)), lag)
            for lag in range(1, width)
        )
        return reduce(lambda acc, term: acc.bitwiseXOR(term), preceding, line_hash)

    return F.transform(hashes, hash_window)


def _chunk_boundaries(rolling_hashes: Column, min_lines: int) -> Column:
    """Return the chunk boundaries: 0, the end of each line whose hash is a strict local minimum, and the line count.

    A run of identical lines has no such minimum. Where all neighbouring hashes are equal, a boundary is placed every
    `min_lines` lines instead.
    """
    n_lines = F.size(rolling_hashes)

    def is_boundary(end: Column) -> Column:
        current = F.get(rolling_hashes, end - 1)
        neighbours = [
            F.get(rolling_hashes, end - 1 + offset)
            for offset in range(1 - min_lines, min_lines)
            if offset
        ]
        breaks_tie = (
            (end % min_lines == 0)
            & (current == F.least(*neighbours))
            & (current == F.greatest(*neighbours))
        )
        is_cut_point = end.between(min_lines, n_lines - min_lines) & (
            (current < F.least(*neighbours)) | breaks_tie
        )
        return (end == 0) | (end == n_lines) | is_cut_point

    return F.filter(F.sequence(F.lit(0), n_lines), is_boundary).cast("array<bigint>")


def _split_into_chunks(hashes: Column, min_lines: int, hash_lines: int) -> Column:
    """Split a document's line hashes into chunks and return the line span and fingerprint of each."""

    def build_chunk(start: Column, end: Column) -> Column:
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct(
            span.alias("span"),
            F.xxhash64(_slice_by_span(hashes, span)).alias("fingerprint"),
        )

    def split_at_boundaries(boundaries: Column) -> Column:
        n_chunks = F.size(boundaries) - 1
        return F.zip_with(
            F.slice(boundaries, 1, n_chunks),
            F.slice(boundaries, 2, n_chunks),
            build_chunk,
        )

    boundaries = let(
        _rolling_hashes(hashes, hash_lines),
        lambda rolling: _chunk_boundaries(rolling, min_lines),
    )
    return F.when(F.size(hashes) >= min_lines, let(boundaries, split_at_boundaries))


def _remaining_windows(
    hashed_docs: DataFrame, duplicate_chunks: DataFrame, width: int
) -> DataFrame:
    """Return the line span and fingerprint of each window not contained in a single removed chunk.

    A contained window is already removed and cannot be a first occurrence. A window spanning two removed chunks can
    be, so it is included.
    """
    excluded_span = F.struct("start", (F.col("end") - width + 1).alias("end"))
    excluded_starts = duplicate_chunks.groupBy("key").agg(
        F.sort_array(F.collect_set(excluded_span)).alias("settled")
    )

    def build_window(start: Column) -> Column:
        span = F.struct(start.alias("start"), (start + width).alias("end"))
        hashes = (
            F.get("hashes", (start + offset).cast("int")) for offset in range(width)
        )
        return F.struct(span.alias("span"), F.xxhash64(*hashes).alias("fingerprint"))

    gaps = gaps_between(spans_or_empty("settled"), F.size("hashes") - width + 1)
    gaps = F.filter(gaps, lambda gap: gap["start"] < gap["end"])
    starts = F.flatten(
        F.transform(gaps, lambda gap: F.sequence(gap["start"], gap["end"] - 1))
    )
    return shuffle_hash_join(hashed_docs, excluded_starts, ["key"], "left").select(
        "key", F.inline(F.transform(starts, build_window))
    )


def _find_duplicate_candidates(texts: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return the non-blank chunks or windows whose fingerprint occurs more than once, with their binary content."""
    duplicate_fingerprints = (
        chunks.groupBy("fingerprint").count().where("count > 1").select("fingerprint")
    )
    candidate_spans = (
        skew_join(chunks, duplicate_fingerprints, ["fingerprint"])
        .groupBy("key")
        .agg(F.collect_set("span").alias("spans"))
    )

    def extract_content(lines: Column) -> Column:
        return F.transform(
            "spans",
            lambda span: span.withField(
                "content", F.array_join(_slice_by_span(lines, span), "\n")
            ),
        )

    candidates = shuffle_hash_join(texts, stage(candidate_spans), ["key"]).select(
        "key", F.inline(let(F.split("text", "\n"), extract_content))
    )
    return stage(
        candidates.where(F.col("content").rlike(r"\S")).withColumn(
            "content", F.col("content").cast("binary")
        )
    )


def _find_later_duplicates(candidates: DataFrame) -> DataFrame:
    """Return the candidates that start at or after the end of the first occurrence of the same content."""
    start, end = (
        F.struct("key", F.col(col_name).alias("line")) for col_name in ("start", "end")
    )
    first_occurrences = candidates.groupBy("content").agg(F.min(end).alias("first_end"))
    return (
        skew_join(candidates, first_occurrences, ["content"])
        .where(start >= F.col("first_end"))
        .select("key", "start", "end")
    )
