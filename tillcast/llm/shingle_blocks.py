"""Candidate generation for shingle-set similarity, using prefix filtering on a corpus-wide inverted index.

Any n - ceil(t * n) + 1 shingles of a set of size n overlap every set that is similar at threshold t, so the set probes
only that many of its shortest posting lists. Lists with the same first entry form a *block*, so near-duplicates are
compared once rather than once per shingle.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm import arrays
from tillcast.llm.batches import map_groups, numbers, text_blocks, text_slices
from tillcast.llm.frames import DOCUMENT_KEY, skew_join, shuffle_partitions, stage
from tillcast.llm.shingles import SimilarityConfig, compute_shingle_sets

# Sets up to this size index all their shingles. Larger sets index their probe prefix plus this extra fraction.
_SMALL_SET_SIZE = 128
_EXTRA_PREFIX_FRACTION = Fraction(3, 20)
_POSTINGS_PER_BUCKET = 1 << 20
_MAX_UNSALTED_LIST_LENGTH = 8


def compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each document's shingle-set size, digest and inverted index postings.

    Prefix filtering finds every similar pair as long as all documents use the same shingle order. Small sets are
    ordered by posting list length alone (lane 0). Large sets put a fixed hash range first and order only that range
    by list length (lane 1), so they need not index the rest. A set that could match both small and large sets is
    indexed in both lanes; the lane is stored in a posting's lowest bit. `n_spare` is the number of posting lists per
    lane that the document can skip when probing. Duplicates of an earlier set in the batch emit no postings.
    """
    schema = f"key {DOCUMENT_KEY}, n_shingles long, digest binary, n_spare array<long>, postings binary"
    return texts.mapInArrow(
        partial(_compute_batch_signatures, similarity=similarity), schema
    )


def with_blocks(representatives: DataFrame, signatures: DataFrame) -> DataFrame:
    """Return one row per representative and `block` that it probes. Both inputs are keyed by `entry`."""
    lane_window = Window.partitionBy("entry", "lane")
    n_spare = F.col("n_spare")
    # Filter out documents that can skip all their shared posting lists. This removes nearly all documents.
    postings = stage(
        _shared_postings(signatures)
        .withColumn("lane", F.col("shingle").bitwiseAND(1).cast("int"))
        .join(representatives.select("entry", "n_spare"), "entry")
        .withColumn("n_spare", n_spare[F.col("lane")])
        .withColumn("has_more", F.count("*").over(lane_window) > n_spare)
        .where("has_more")
    )
    list_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("length"), F.min("entry").alias("block")
    )
    probes = (
        skew_join(postings, list_stats.where("length > 1"), ["shingle"])
        .repartition("entry")
        .withColumn(
            "place",
            F.row_number().over(lane_window.orderBy(F.desc("length"), F.desc("block"))),
        )
        .where(F.col("place") > n_spare)
    )
    return (
        probes.select("entry", "block")
        .distinct()
        .join(representatives, "entry")
        .drop("entry", "n_spare")
    )


def _compute_batch_signatures(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    numerator, denominator = similarity.ratio.as_integer_ratio()
    max_prefix_hash = np.uint64(
        int(min(1, 1 - similarity.ratio + _EXTRA_PREFIX_FRACTION) * (2**64 - 1))
    )
    for block in text_blocks(batches):
        hashes, offsets = compute_shingle_sets(block["text"], similarity.shingle_words)
        sizes = np.diff(offsets)
        n_probes = sizes * (denominator - numerator) // denominator + 1
        n_small_lane = np.where(
            sizes * numerator <= _SMALL_SET_SIZE * denominator, sizes, 0
        )
        n_in_range = arrays.row_sums(hashes <= max_prefix_hash, offsets)
        n_large_lane = np.where(
            sizes > _SMALL_SET_SIZE, np.maximum(n_in_range, n_probes), 0
        )
        digests = np.column_stack(
            [
                arrays.row_sums(values, offsets)
                for values in (hashes, arrays.mix64(hashes))
            ]
        )
        with_id = np.flatnonzero(block["key"].field("doc_id").is_valid())
        is_first = np.isin(
            np.arange(len(sizes)),
            with_id[np.unique(digests[with_id], axis=0, return_index=True)[1]],
        )
        n_postings = np.column_stack([n_small_lane, n_large_lane]) * is_first[:, None]
        lanes = np.repeat(np.tile(np.uint64([0, 1]), len(sizes)), n_postings.ravel())
        postings = (
            hashes[arrays.concat_ranges(np.repeat(offsets[:-1], 2), n_postings.ravel())]
            << np.uint64(1)
            | lanes
        )
        pair_offsets = 2 * np.arange(len(sizes) + 1)
        yield pa.record_batch(
            {
                "key": block["key"],
                "n_shingles": sizes,
                "digest": arrays.pack_bytes(digests.ravel(), pair_offsets),
                "n_spare": arrays.pack_lists(
                    (n_postings - n_probes[:, None]).ravel(), pair_offsets
                ),
                "postings": arrays.pack_bytes(
                    postings, arrays.lengths_to_offsets(n_postings.sum(axis=1))
                ),
            }
        )


def _shared_postings(signatures: DataFrame) -> DataFrame:
    """Return the (`entry`, `shingle`) rows of all posting lists with more than one entry.

    Most lists are singletons, so postings are shuffled as packed arrays and expanded only after those are dropped.
    """
    [n_postings] = signatures.agg(F.sum(F.length("postings") / 8)).first()
    n_buckets = max(
        shuffle_partitions(signatures), int(n_postings or 0) // _POSTINGS_PER_BUCKET
    )
    schema = "bucket long, shingles binary, entries binary, hot binary"
    bucketed = signatures.select("entry", "postings").mapInArrow(
        partial(_partition_postings, n_buckets=n_buckets), schema
    )
    return map_groups(
        bucketed, "bucket", _drop_singleton_postings, "entry long, shingle long"
    )


def _partition_postings(
    batches: Iterator[pa.RecordBatch], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition postings by shingle. Hot shingles are salted, but keep one posting in their unsalted bucket."""
    for batch in batches:
        for rows in text_slices(batch["postings"], 8 * _POSTINGS_PER_BUCKET):
            data, offsets = arrays.unpack_bytes(batch["postings"][rows])
            shingles, entries = data.view(np.int64), np.repeat(
                numbers(batch, "entry")[rows], np.diff(offsets) // 8
            )
            by_shingle = np.argsort(shingles)
            lengths = np.diff(arrays.run_offsets(shingles[by_shingle]))
            is_hot, salts = np.empty(len(shingles), bool), np.empty(
                len(shingles), np.int64
            )
            is_hot[by_shingle] = np.repeat(lengths > _MAX_UNSALTED_LIST_LENGTH, lengths)
            salts[by_shingle] = arrays.concat_ranges(np.zeros_like(lengths), lengths)
            buckets = ((shingles >> 1) + salts * is_hot) % n_buckets
            by_bucket = np.argsort(
                buckets.astype(np.min_scalar_type(n_buckets)), kind="stable"
            )
            bounds = arrays.run_offsets(buckets[by_bucket])
            packed = [
                arrays.pack_bytes(values[by_bucket], bounds)
                for values in (shingles, entries, is_hot)
            ]
            yield pa.record_batch(
                [buckets[by_bucket[bounds[:-1]]], *packed],
                ["bucket", "shingles", "entries", "hot"],
            )


def _drop_singleton_postings(bucket: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    shingles, entries = (
        arrays.unpack_bytes(bucket[name])[0].view(np.int64)
        for name in ("shingles", "entries")
    )
    _, list_ids, lengths = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = (lengths[list_ids] > 1) | arrays.unpack_bytes(bucket["hot"])[0].view(
        bool
    )
    yield pa.record_batch({"entry": entries[is_shared], "shingle": shingles[is_shared]})
