"""Detect benchmark contamination in training documents using a word-level suffix array per training shard.

Documents are split into shards as they are read, and every suffix of every benchmark item is binary-searched in every
shard. The benchmark is sent to the tasks in chunks, one per job. With a single chunk the corpus is never shuffled. Each
additional chunk costs one corpus scan whose hits are staged, and a single join attaches all of them to the documents.

Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.columns import let, unique_column_name
from tillcast.llm import arrays
from tillcast.llm.batches import annotate_texts, text_blocks
from tillcast.llm.frames import (
    SPANS,
    covered_length,
    shuffle_hash_join,
    stage,
    with_struct_fields,
)
from tillcast.llm.suffix_array import find_matching_ranges, build_suffix_array
from tillcast.llm.words import NON_ALPHANUMERIC, Words, split_words

_MATCH_TYPE = (
    "struct<length: bigint, doc_word: bigint, item_id: string, item_word: bigint>"
)
_CONTAMINATION_FIELDS = f"n_words: bigint, hit_spans: {SPANS}, item_ids: array<string>, longest_match: {_MATCH_TYPE}"


@dataclass(frozen=True)
class DecontaminationSettings:
    """Matching settings. A window is `window_words` consecutive words of an item, or an entire shorter non-empty item.

    `shard_bytes` limits the text indexed by one suffix array. `portion_bytes` limits the benchmark text per job, but
    only on average, because whole items are hash-partitioned into chunks. Neither affects the result.
    """

    window_words: int = 10
    shard_bytes: int = 2 << 20
    portion_bytes: int = 16 << 20


@dataclass(frozen=True)
class _BenchmarkItems:
    ids: pa.Array
    words: Words


class _TerminatedSequences:
    """Concatenated word ids of multiple texts, with an `end` sentinel after each text."""

    def __init__(self, word_ids: np.ndarray, offsets: np.ndarray, end: int):
        self.symbols = np.insert(word_ids, offsets[1:], end)
        self.offsets = offsets + np.arange(len(offsets))
        self.text_at = arrays.offsets_to_row_indices(self.offsets)

    def word_at(self, positions: np.ndarray) -> np.ndarray:
        return positions - self.offsets[self.text_at[positions]]

    def list_per_text(self, values: pa.Array, texts: np.ndarray) -> pa.Array:
        """Group `values` into one list per text. `texts` holds each value's text index and must be ascending."""
        return arrays.pack_lists(
            values, np.searchsorted(texts, np.arange(len(self.offsets)))
        )


class _Shard:
    """A suffix array over a batch of training texts, with the benchmark items encoded in the same vocabulary."""

    def __init__(self, texts: pa.Array, items: _BenchmarkItems):
        words = split_words(texts, NON_ALPHANUMERIC)
        word_ids, vocabulary = words.numbered()
        self.training = _TerminatedSequences(word_ids, words.offsets, len(vocabulary))
        self.order = build_suffix_array(self.training.symbols)
        item_word_ids = (
            pc.index_in(items.words.as_arrow(), vocabulary).fill_null(-1).to_numpy()
        )
        self.test = _TerminatedSequences(item_word_ids, items.words.offsets, -1)

    def matches(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        return find_matching_ranges(
            self.training.symbols, self.order, self.test.symbols
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    screening: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Annotate each document with its overlap with a benchmark that has `item_id` and `text` columns.

    - `n_words`, `n_hit`, `hit_spans`: the word count, the number of words inside any matched window, and their ranges
    - `item_ids`: the distinct ids of the items with a matched window, as sorted strings
    - `longest_match`: the longest exact match containing a window, with its document and item offsets, or null

    A null document or item text has no words. Rows are evaluated independently, so ids may be null or duplicated. An
    item with a null id still produces hits but is omitted from `item_ids`.
    """
    *earlier_chunks, last_chunk = _portions(benchmark, screening)
    scanned = _scan_benchmark_chunk(
        docs.select(F.struct("*").alias("row"), "text"), last_chunk, screening
    )
    chunk_results = F.array("findings")
    if earlier_chunks:
        # Results depend only on the text, so its digest is a valid join key even with null or duplicate ids.
        join_key = F.unhex(F.sha2(F.make_valid_utf8("text"), 256))
        scans = (
            _scan_benchmark_chunk(docs.select("text"), chunk, screening)
            for chunk in earlier_chunks
        )
        hits = [
            stage(
                scan.where(F.size("hit_spans") > 0).select(
                    join_key.alias("key"), "findings"
                )
            )
            for scan in scans
        ]
        merged_hits = stage(
            reduce(DataFrame.union, hits)
            .groupBy("key")
            .agg(F.collect_set("findings").alias("earlier"))
        )
        scanned = shuffle_hash_join(
            scanned.select("row", "findings", join_key.alias("key")),
            merged_hits,
            ["key"],
            "left",
        )
        chunk_results = F.coalesce(F.concat("earlier", chunk_results), chunk_results)
    results_col = unique_column_name(docs, "_portions")
    docs = scanned.select("row.*", chunk_results.alias(results_col))
    return (
        with_struct_fields(docs, _merge_chunk_results(F.col(results_col)))
        .drop(results_col)
        .withColumn("n_hit", covered_length("hit_spans"))
    )


def _scan_benchmark_chunk(
    texts: DataFrame, portion: DataFrame, screening: DecontaminationSettings
) -> DataFrame:
    """Add a `findings` column with each text's matches against one benchmark chunk."""
    scan_fn = partial(
        _scan_shard,
        items=_collect_benchmark_items(portion),
        window=screening.window_words,
    )
    findings = F.struct("n_words", "hit_spans", "item_ids", "longest_match")
    return annotate_texts(
        texts, scan_fn, _CONTAMINATION_FIELDS, screening.shard_bytes
    ).withColumn("findings", findings)


def _merge_chunk_results(chunk_results: Column) -> Column:
    """Merge per-chunk results. Span starts and ends are sorted separately; a start past the previous end marks a gap."""
    spans = F.flatten(chunk_results["hit_spans"])

    def merge_intervals(bounds: Column) -> Column:
        starts = F.filter(
            bounds["starts"],
            lambda start, i: (i == 0) | (start > F.get(bounds["ends"], i - 1)),
        )
        ends = F.filter(
            bounds["ends"],
            lambda end, i: F.coalesce(
                end < F.get(bounds["starts"], i + 1), F.lit(True)
            ),
        )
        return F.arrays_zip(starts, ends).cast(SPANS)

    bounds = F.struct(
        F.sort_array(spans["start"]).alias("starts"),
        F.sort_array(spans["end"]).alias("ends"),
    )
    return F.struct(
        chunk_results[0]["n_words"].alias("n_words"),
        let(bounds, merge_intervals).alias("hit_spans"),
        F.sort_array(
            F.array_distinct(F.array_compact(F.flatten(chunk_results["item_ids"])))
        ).alias("item_ids"),
        F.array_max(chunk_results["longest_match"]).alias("longest_match"),
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    screening: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return the rows that contain no benchmark window, with their columns unchanged."""
    row_col = unique_column_name(docs, "_row")
    annotated = find_contamination(
        docs.select(F.struct("*").alias(row_col), "text"), benchmark, screening
    )
    return annotated.where("n_hit = 0").select(f"{row_col}.*")


def longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    screening: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return the longest exact match in the corpus for each suffix of each item, with one location where it occurs.

    The columns are `item_id`, `item_word`, `length`, `doc_id` and `doc_word`. Lengths and zero-based offsets are in
    words. Suffixes whose first word is not in the corpus are omitted.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "item_id string, item_word long, length long, doc_id long, doc_word long"
    chunks = map(_collect_benchmark_items, _portions(benchmark, screening))
    search_fns = (
        partial(_find_longest_matches_in_partition, items, screening.shard_bytes)
        for items in chunks
    )
    matches = reduce(
        DataFrame.union,
        [stage(texts.mapInArrow(search_fn, schema)) for search_fn in search_fns],
    )
    best_match = F.max(F.struct("length", "doc_id", "doc_word")).alias("best")
    return (
        matches.groupBy("item_id", "item_word")
        .agg(best_match)
        .select("item_id", "item_word", "best.*")
    )


def _portions(
    benchmark: DataFrame, screening: DecontaminationSettings
) -> list[DataFrame]:
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    ).distinct()
    n_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    n_chunks = n_bytes // screening.portion_bytes + 1
    chunk_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_chunks))
    return [items.where(chunk_id == i) for i in range(n_chunks)]


def _collect_benchmark_items(portion: DataFrame) -> _BenchmarkItems:
    table = portion.toArrow().sort_by(
        [("item_id", "ascending"), ("text", "ascending")], null_placement="at_start"
    )
    return _BenchmarkItems(
        table["item_id"].combine_chunks(), split_words(table["text"], NON_ALPHANUMERIC)
    )


def _scan_shard(texts: pa.Array, items: _BenchmarkItems, window: int) -> pa.StructArray:
    shard = _Shard(texts, items)
    window_sizes = np.minimum(np.diff(items.words.offsets), window)[shard.test.text_at]
    # For each training word, the length and benchmark position of the longest match starting there that contains a window.
    lengths, item_positions = np.zeros((2, len(shard.order)), np.int64)
    window_matches = [np.empty((0, 3), np.int64)]
    for length, starts, low, high in shard.matches():
        if (hits := np.flatnonzero(window_sizes[starts] <= length)).size:
            distinct_hits = hits[np.unique(low[hits], return_index=True)[1]]
            n_occurrences = high[distinct_hits] - low[distinct_hits]
            positions = shard.order[
                arrays.concat_ranges(low[distinct_hits], n_occurrences)
            ]
            lengths[positions], item_positions[positions] = length, np.repeat(
                starts[distinct_hits], n_occurrences
            )
            window_matches.append(
                np.column_stack([low, high, shard.test.text_at[starts]])[
                    window_sizes[starts] == length
                ]
            )
    hit_documents, hit_items = _items_by_document(shard, np.concatenate(window_matches))
    return arrays.pack_structs(
        n_words=np.diff(shard.training.offsets) - 1,
        hit_spans=_hit_spans(shard.training, lengths),
        item_ids=shard.training.list_per_text(items.ids.take(hit_items), hit_documents),
        longest_match=_longest_per_document(shard, items, lengths, item_positions),
    )


def _hit_spans(training: _TerminatedSequences, lengths: np.ndarray) -> pa.Array:
    """Return the maximal word ranges covered in each document, given the match length at each position."""
    positions = np.flatnonzero(lengths)
    running_max_end = np.maximum.accumulate(positions + lengths[positions])
    first_indices = np.flatnonzero(positions > np.append(-1, running_max_end[:-1]))
    starts = training.word_at(positions[first_indices])
    n_words = (
        running_max_end[np.append(first_indices, len(positions))[1:] - 1]
        - positions[first_indices]
    )
    spans = arrays.pack_structs(start=starts, end=starts + n_words)
    return training.list_per_text(spans, training.text_at[positions[first_indices]])


def _longest_per_document(
    shard: _Shard,
    items: _BenchmarkItems,
    lengths: np.ndarray,
    item_positions: np.ndarray,
) -> pa.Array:
    training = shard.training
    positions = np.flatnonzero(lengths)
    doc_indices = training.text_at[positions]
    best_positions = positions[
        np.lexsort((lengths[positions], doc_indices))[
            arrays.run_offsets(doc_indices)[1:] - 1
        ]
    ]
    longest = arrays.pack_structs(
        length=lengths[best_positions],
        doc_word=training.word_at(best_positions),
        item_id=items.ids.take(shard.test.text_at[item_positions[best_positions]]),
        item_word=shard.test.word_at(item_positions[best_positions]),
    )
    return longest.take(
        pc.index_in(
            np.arange(len(training.offsets) - 1),
            pa.array(training.text_at[best_positions]),
        )
    )


def _items_by_document(
    shard: _Shard, window_matches: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand (low, high, item) suffix array ranges into sorted, distinct (document, item) index pairs."""
    low, high, item_indices = np.unique(window_matches, axis=0).T
    range_offsets = arrays.run_offsets(low, high)
    low, n_occurrences = low[range_offsets[:-1]], (high - low)[range_offsets[:-1]]
    doc_indices = shard.training.text_at[
        shard.order[arrays.concat_ranges(low, n_occurrences)]
    ]
    doc_indices, range_indices = np.divmod(
        np.unique(doc_indices << 32 | np.repeat(np.arange(len(low)), n_occurrences)),
        1 << 32,
    )
    n_items = np.diff(range_offsets)[range_indices]
    packed_pairs = (
        np.repeat(doc_indices, n_items) << 32
        | item_indices[arrays.concat_ranges(range_offsets[range_indices], n_items)]
    )
    return np.divmod(np.unique(packed_pairs), 1 << 32)


def _find_longest_matches_in_partition(
    items: _BenchmarkItems, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each match that is longer than all previous matches for the same suffix in this partition."""
    best_lengths = np.zeros(items.words.offsets[-1] + len(items.ids), np.int64)
    for block in text_blocks(batches, shard_bytes):
        shard = _Shard(block["text"], items)
        lengths, positions = np.zeros((2, len(best_lengths)), np.int64)
        for length, starts, low, _ in shard.matches():
            lengths[starts], positions[starts] = length, shard.order[low]
        improved = np.flatnonzero(lengths > best_lengths)
        best_lengths[improved] = lengths[improved]
        yield pa.record_batch(
            {
                "item_id": items.ids.take(shard.test.text_at[improved]),
                "item_word": shard.test.word_at(improved),
                "length": lengths[improved],
                "doc_id": block["doc_id"].take(
                    shard.training.text_at[positions[improved]]
                ),
                "doc_word": shard.training.word_at(positions[improved]),
            }
        )
