"""Exact substring deduplication: remove long byte strings that repeat in a corpus, using sharded suffix arrays.

A *window* is any `window` consecutive bytes of a document. Comparing all pairs of shards would be quadratic, so data
is partitioned by content. A window's *anchor* is its minimizer: the minimum hash of its shorter substrings, which
identical windows share. A *segment* ("stretch" in columns and attributes) is a run of windows with the same anchor.

1. Partition segments by anchor. A segment whose anchor occurs only once cannot contain a repeat and is filtered out.
2. Build a suffix array and a longest common prefix (LCP) array per shard, in which identical windows are adjacent.
3. For anchors that span several shards, merge their sorted windows using binary search.

A passage quoted by many documents produces a hot anchor, which is salted across shards. Merging all its windows
would be expensive, so the distinct segments of those shards go through steps 1 and 2 again, with anchors almost as
long as a window. Hashes are used only for routing: every repeat is verified by comparing bytes.
"""

from collections import deque
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillcast.functions.columns import let
from tillcast.llm import arrays
from tillcast.llm.batches import map_groups, numbers, text_blocks
from tillcast.llm.frames import (
    DOCUMENT_KEY,
    skew_join,
    document_key,
    gaps_between,
    shuffle_hash_join,
    merge_spans,
    spans_or_empty,
    stage,
    stage_and_count,
    join_document_results,
)
from tillcast.llm.suffix_array import build_lcp_array, build_suffix_array
from tillcast.operators.joins import repartition_for_fanout

_WINDOW_BATCH_SIZE = 1 << 16
_MAX_WINDOWS_PER_SEGMENT = 2048
_POSITION_FIELDS = [
    ("key", pa.struct([("doc_id", pa.int64()), ("text_hash", pa.int64())])),
    ("start", pa.int64()),
]
# Each shard emits repeated spans, hot-anchor segments to split again, and sorted runs of windows to merge.
_RESULT_SCHEMA = pa.schema(
    [
        ("kind", pa.string()),
        *_POSITION_FIELDS,
        ("end", pa.int64()),
        ("text", pa.binary()),
        ("bucket", pa.int64()),
        ("places", pa.list_(pa.struct(_POSITION_FIELDS))),
    ]
)


def remove_repeated_substrings(
    docs: DataFrame, window: int = 400, shard_bytes: int = 1 << 19, crowd: int = 128
) -> DataFrame:
    """Add `removed_spans` (maximal byte ranges covered by repeated windows) and `kept_bytes` (the remaining bytes).

    A window is repeated if it occurs at any other position, even in the same document. All occurrences are removed.
    Spans can split a multibyte character, so `kept_bytes` is binary. Null text is treated as empty, and text shorter
    than `window` is unchanged. Each row is a separate document: duplicate rows count as repeats, and ids may be null.

    `shard_bytes` limits the size of a suffix array, and `crowd` is the number of segments above which an anchor is
    salted. Neither affects the result.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1: {window}")
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = docs.select(
        document_key().alias("key"),
        F.lit(0).cast("long").alias("start"),
        content.alias("text"),
    )
    merged_spans = stage(
        merge_spans(
            _find_repeated_spans(texts, window, shard_bytes, crowd), "removed_spans"
        )
    )
    docs = join_document_results(docs, merged_spans).withColumn(
        "removed_spans", spans_or_empty("removed_spans")
    )
    return docs.withColumn(
        "kept_bytes", let(content, partial(_remove_spans, F.col("removed_spans")))
    )


def _remove_spans(spans: Column, content: Column) -> Column:
    def extract_gap(gap: Column) -> Column:
        return F.substring(content, gap["start"] + 1, gap["end"] - gap["start"]).cast(
            "string"
        )

    return F.array_join(
        F.transform(gaps_between(spans, F.length(content)), extract_gap), ""
    ).cast("binary")


def _find_repeated_spans(
    texts: DataFrame, window: int, shard_bytes: int, crowd: int
) -> DataFrame:
    kind, pass_results = F.col("kind"), []
    salt = F.pmod(F.xxhash64("key", "start"), F.ceil(F.col("n_stretches") / crowd))
    for anchor_bytes, may_recut in (
        (max(1, window // 4), True),
        (window - window // 12, False),
    ):
        shards = repartition_for_fanout(
            _find_candidate_segments(texts, window, anchor_bytes), "anchor", salt
        ).sortWithinPartitions("anchor")
        search = partial(
            _search_shards,
            window=window,
            shard_bytes=shard_bytes,
            crowd=crowd,
            may_recut=may_recut,
        )
        result, n_hot_segments = stage_and_count(
            shards.mapInArrow(search, from_arrow_schema(_RESULT_SCHEMA)),
            kind == "stretch",
        )
        pass_results.append(result)
        if not n_hot_segments:
            break
        texts = result.where(kind == "stretch").select("key", "start", "text")
    result = reduce(DataFrame.union, pass_results)
    runs = result.where(kind == "run").select("bucket", "text", "places")
    local_spans = result.where(kind == "span").select("key", "start", "end")
    return local_spans.union(
        map_groups(
            runs,
            "bucket",
            partial(_merge_runs, window=window),
            local_spans.schema.toDDL(),
        )
    )


def _find_candidate_segments(
    texts: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Return the segments whose anchor occurs more than once. Text is extracted only for these segments."""
    split = partial(_split_into_segments, window=window, anchor_bytes=anchor_bytes)
    schema = f"key {DOCUMENT_KEY}, start long, skipped int, n_bytes int, anchor long, n_places int"
    segments = stage(texts.mapInArrow(split, schema))
    anchors = segments.groupBy("anchor").agg(
        F.count("*").alias("n_stretches"), F.sum("n_places").alias("n_places")
    )
    candidates = (
        skew_join(segments, anchors.where("n_places > 1").drop("n_places"), ["anchor"])
        .groupBy("key", "start")
        .agg(
            F.collect_set(
                F.struct("skipped", "n_bytes", "anchor", "n_stretches")
            ).alias("wanted")
        )
    )
    return (
        shuffle_hash_join(texts, stage(candidates), ["key", "start"])
        .select("key", "start", "text", F.inline("wanted"))
        .select(
            "key",
            (F.col("start") + F.col("skipped")).alias("start"),
            F.substring("text", F.col("skipped") + 1, F.col("n_bytes")).alias("text"),
            "anchor",
            "n_stretches",
        )
    )


def _widen_rolling_aggregate(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Widen a rolling aggregate from `width` to `target_width` positions by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width += step
    return values


def _find_anchor_positions(
    data: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every `anchor_bytes`-byte substring and the position of each window's leftmost minimizer."""
    seeds, width = (
        (arrays.sliding_uint64(data)[:-8].copy(), 8)
        if anchor_bytes >= 8
        else (data.astype(np.uint64), 1)
    )
    hashes = arrays.mix64(
        _widen_rolling_aggregate(
            seeds, width, anchor_bytes, lambda left, right: arrays.mix64(left) + right
        )
    )
    sort_keys = hashes << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    return hashes, _widen_rolling_aggregate(
        sort_keys, 1, window - anchor_bytes + 1, np.minimum
    ).astype(np.uint32)


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = arrays.unpack_bytes(batch["text"])
        # Boundaries of each text's half-open range of valid window start positions.
        text_bounds = np.union1d(offsets, offsets - window + 1)
        anchor_runs = []
        for start in range(0, len(data) - window + 1, _WINDOW_BATCH_SIZE):
            hashes, positions = _find_anchor_positions(
                data[start : start + _WINDOW_BATCH_SIZE + window - 1],
                window,
                anchor_bytes,
            )
            is_start = arrays.is_run_start(positions)
            is_start[
                text_bounds[
                    slice(
                        *np.searchsorted(text_bounds, [start, start + len(positions)])
                    )
                ]
                - start
            ] = True
            run_starts = np.flatnonzero(is_start)
            anchor_runs.append(
                (
                    start + run_starts,
                    np.diff(run_starts, append=len(positions)),
                    hashes[positions[run_starts]],
                )
            )
        if not anchor_runs:
            continue
        run_starts, n_windows, anchors = map(
            np.concatenate, zip(*anchor_runs, strict=True)
        )
        rows = np.searchsorted(offsets, run_starts, "right") - 1
        in_bounds = run_starts + window <= offsets[rows + 1]
        rows, relative_starts, anchors = (
            rows[in_bounds],
            (run_starts - offsets[rows])[in_bounds],
            anchors[in_bounds],
        )
        # In periodic text the anchor's position changes each period but its hash does not, so merge those runs.
        bounds = arrays.run_offsets(
            rows, anchors, relative_starts // _MAX_WINDOWS_PER_SEGMENT
        )
        first_runs = bounds[:-1]
        yield pa.record_batch(
            {
                "key": batch["key"].take(rows[first_runs]),
                "start": batch["start"].take(rows[first_runs]),
                "skipped": relative_starts[first_runs].astype(np.int32),
                "n_bytes": (
                    arrays.row_sums(n_windows[in_bounds], bounds) + window - 1
                ).astype(np.int32),
                "anchor": anchors[first_runs].view(np.int64),
                "n_places": np.diff(bounds).astype(np.int32),
            }
        )


def _build_result_batch(kind: str, **columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))
    null_columns = {
        field.name: pa.nulls(n_rows, field.type) for field in _RESULT_SCHEMA
    }
    return pa.record_batch(
        null_columns | columns | {"kind": pa.repeat(kind, n_rows)}
    ).cast(_RESULT_SCHEMA)


class _Shard:
    """Suffix array over a batch of segments. Identical segments are indexed once and weighted by their count."""

    def __init__(self, segments: pa.RecordBatch, window: int):
        self.stretches, self.window = segments, window
        encoded = segments["text"].dictionary_encode()
        self.text_of_row = encoded.indices.to_numpy()
        _, self.row_of_text, weights = np.unique(
            self.text_of_row, return_index=True, return_counts=True
        )
        self.data, self.offsets = arrays.unpack_bytes(encoded.dictionary)
        self.text_at = arrays.offsets_to_row_indices(self.offsets)

        suffix_array = build_suffix_array(self.data)
        group_ids = np.cumsum(build_lcp_array(self.data, suffix_array) < window)
        is_window = np.zeros(len(suffix_array), bool)
        is_window[
            arrays.concat_ranges(self.offsets[:-1], np.diff(self.offsets) - window + 1)
        ] = True
        ranks = np.flatnonzero(is_window[suffix_array])
        window_starts = suffix_array[ranks]
        bounds = arrays.run_offsets(group_ids[ranks])
        occurrences = arrays.row_sums(weights[self.text_at[window_starts]], bounds)
        self.repeated = np.sort(
            window_starts[np.repeat(occurrences > 1, np.diff(bounds))]
        )
        self.distinct_in_order = window_starts[bounds[:-1]]

    def repeated_spans(self) -> pa.RecordBatch:
        """Return the document byte ranges covered by windows that repeat within this shard."""
        text_ids = self.text_at[self.repeated]
        relative_starts = self.repeated - self.offsets[text_ids]
        bounds = arrays.run_offsets(
            text_ids, relative_starts - np.arange(len(relative_starts))
        )
        span_offsets = np.searchsorted(
            text_ids[bounds[:-1]], np.arange(len(self.offsets))
        )
        n_spans = np.diff(span_offsets)[self.text_of_row]
        spans = arrays.concat_ranges(span_offsets[self.text_of_row], n_spans)
        rows = np.repeat(np.arange(len(n_spans)), n_spans)
        base_offsets = numbers(self.stretches, "start")[rows]
        starts = base_offsets + relative_starts[bounds[spans]]
        ends = base_offsets + relative_starts[bounds[spans + 1] - 1] + self.window
        return _build_result_batch(
            "span", key=self.stretches["key"].take(rows), start=starts, end=ends
        )

    def distinct_stretches(self, row_mask: np.ndarray) -> pa.RecordBatch:
        """Return the segments selected by `row_mask`, deduplicated by text."""
        rows = self.stretches.take(self.row_of_text[row_mask[self.row_of_text]])
        return _build_result_batch(
            "stretch", key=rows["key"], start=rows["start"], text=rows["text"]
        )

    def sorted_runs(
        self, row_mask: np.ndarray, n_buckets: np.ndarray
    ) -> pa.RecordBatch:
        """Return the selected rows' distinct windows in suffix order, bucketed by content hash within each anchor."""
        positions = self.distinct_in_order[
            row_mask[self.row_of_text][self.text_at[self.distinct_in_order]]
        ]
        text_ids = self.text_at[positions]
        rows = self.row_of_text[text_ids]
        windows = np.lib.stride_tricks.sliding_window_view(self.data, self.window)[
            positions
        ]
        hashes = np.einsum(
            "ij,j->i",
            windows,
            arrays.mix64(np.arange(1, self.window + 1, dtype=np.uint64)),
        )
        buckets = (
            numbers(self.stretches, "anchor")[rows]
            + arrays.mix64(hashes).view(np.int64) % n_buckets[rows]
        )
        bucket_order = np.argsort(buckets, kind="stable")
        bounds = arrays.run_offsets(buckets[bucket_order])
        starts = (
            numbers(self.stretches, "start")[rows] + positions - self.offsets[text_ids]
        )
        locations = arrays.pack_structs(
            key=self.stretches["key"].take(rows[bucket_order]),
            start=starts[bucket_order],
        )
        return _build_result_batch(
            "run",
            bucket=buckets[bucket_order[bounds[:-1]]],
            text=arrays.pack_bytes(windows[bucket_order].ravel(), bounds * self.window),
            places=arrays.pack_lists(locations, bounds),
        )


def _search_shards(
    batches: Iterator[pa.RecordBatch],
    window: int,
    shard_bytes: int,
    crowd: int,
    may_recut: bool,
) -> Iterator[pa.RecordBatch]:
    for segments in text_blocks(batches, shard_bytes):
        shard = _Shard(segments, window)
        global_counts = numbers(segments, "n_stretches")
        local_counts = np.diff(arrays.run_offsets(numbers(segments, "anchor")))
        is_cross_shard = np.repeat(local_counts, local_counts) < global_counts
        needs_resplit = is_cross_shard & (global_counts > crowd) & may_recut
        yield shard.repeated_spans()
        yield shard.distinct_stretches(needs_resplit)
        yield shard.sorted_runs(
            is_cross_shard & ~needs_resplit, -(-global_counts // crowd)
        )


def _merge_runs(runs: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    """Merge one bucket's sorted runs pairwise and yield the spans of windows that occur in multiple shards."""
    data, offsets = arrays.unpack_bytes(runs["text"])
    windows = data.view(f"S{window}")
    is_repeated = np.zeros(len(windows), bool)
    merge_queue = deque(np.split(np.arange(len(windows)), offsets[1:-1] // window))
    while len(merge_queue) > 1:
        left = merge_queue.popleft()
        right = merge_queue.popleft()
        insertion_points = np.searchsorted(windows[left], windows[right])
        candidates = left.take(insertion_points, mode="clip")
        is_match = windows[candidates] == windows[right]
        is_repeated[candidates[is_match]] = is_repeated[right[is_match]] = True
        merge_queue.append(
            np.insert(left, insertion_points[~is_match], right[~is_match])
        )
    locations = runs["places"].flatten().filter(is_repeated)
    starts = locations.field("start").to_numpy()
    yield pa.record_batch(
        {"key": locations.field("key"), "start": starts, "end": starts + window}
    )
