"""Detect near-duplicate vectors by searching a proximity graph built with robust pruning.

1. Identical vectors are deduplicated into one *point*, and each label's points are split into overlapping clusters.
2. A graph is built per cluster shard, and each point's adjacency lists are merged across its shards.
3. Each point queries its clusters starting from their medoids, and candidates are verified in double precision.
4. Recall is measured against brute force on a sample, which grows until enough of its points have links. If recall
   is below the target, the search is retried with more overlap.

A dense cluster that clustering cannot split further is divided into shards, and each of its points searches them all.
Links are counted locally, so pairs are never shuffled. Clusters and graphs only guide the search, and are built on
quantized codes a quarter the size of the vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillcast.llm import arrays, proximity_graph
from tillcast.llm.batches import map_groups, numbers
from tillcast.llm.components import connected_components
from tillcast.llm.frames import skew_join, stage, tile_number
from tillcast.llm.vector_shards import (
    quantize_vector,
    dequantize_vectors,
    split_into_overlapping_cells,
    normalize_vectors,
)
from tillcast.sources.results import create_result_dataframe

# The search runs in single precision and expands nodes this far below the threshold, so that it can cross small gaps.
_RANGE_SLACK = 0.03
_AUDIT_BATCH_SIZE = 2048
_LINK_COUNT_SCHEMA = "point long, vec_id long, n_expected long"


@dataclass(frozen=True)
class GraphSearchSettings:
    """Graph search settings. Vectors with the same label are linked at a cosine similarity of at least `min_cosine`.

    Clusters hold about `cluster_size` points, and each point belongs to `overlap` of them. `degree` and `alpha` control
    pruning, and `beam` the greedy search. The recall audit compares batches of `audit_size` sampled points with all
    others until `audit_linked` of them have a link or no points remain, so it costs more when links are rare.
    """

    min_cosine: float = 0.93
    cluster_size: int = 512
    overlap: int = 3
    degree: int = 16
    alpha: float = 1.2
    beam: int = 8
    audit_size: int = 1024
    min_recall: float = 0.9
    max_attempts: int = 3
    seed: int = 42
    audit_linked: int = 100


def near_duplicate_vectors(
    embeddings: DataFrame, search: GraphSearchSettings = GraphSearchSettings()
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each row, plus the `audited_recall` of the whole run.

    `n_links` counts the other rows linked directly. `component_id` is the minimum id in the connected component, and
    the row with that id is `kept`. Every link meets the threshold. A row has no links if its id, label or vector is
    null, or if its vector is empty, all zeros or has a null or non-finite element. Vectors of different lengths are
    never linked. Duplicate rows are linked to each other, and rows with the same id are in the same component.

    `audited_recall` is null if recall is undefined because brute force found no links between distinct vectors.
    Raises RuntimeError if the audited recall is still below `min_recall` after `max_attempts`.
    """
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & is_finite
        & F.exists(vector, lambda x: x != 0)
    )
    cell = F.when(is_valid, F.to_json(F.struct("label", F.size(vector).alias("size"))))
    df = embeddings.select(
        F.col("vec_id").cast("long"), cell.alias("cell"), vector.alias("vector")
    )
    # A second hash makes a 128-bit join key, so rows can be joined back to their points without shuffling vectors.
    df = df.withColumns(
        {"point": F.xxhash64("cell", "vector"), "proof": F.xxhash64("vector", "cell")}
    )
    points = stage(
        df.where("cell IS NOT NULL")
        .groupBy("point", "proof", "cell", "vector")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
        .withColumn("code", quantize_vector(F.col("vector")))
    )
    search_results, recall = _search_to_target_recall(points, search)

    representatives = _with_link_counts(points, search_results).select(
        "point", "proof", "n_links", F.col("vec_id").alias("head")
    )
    members = stage(
        skew_join(df, representatives, ["point", "proof"], "left").select(
            "vec_id", "head", "n_links"
        )
    )
    components = connected_components(
        search_results.select("vec_id", "root").union(members.select("vec_id", "head"))
    )
    component_id = F.coalesce("component_id", "vec_id")
    return members.join(
        components.withColumnRenamed("node", "vec_id"), "vec_id", "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        F.lit(recall).cast("double").alias("audited_recall"),
    )


def _search_to_target_recall(
    points: DataFrame, search: GraphSearchSettings
) -> tuple[DataFrame, float | None]:
    ground_truth = _audit_sample(points, search)
    for _ in range(search.max_attempts):
        search_results = _search_clusters(points, search)
        # The search has no false positives, so recall can be computed from counts alone.
        audit_counts = _with_link_counts(points, search_results).join(
            ground_truth, ["point", "vec_id"]
        )
        recall = audit_counts.agg(
            F.avg(F.col("n_found") / F.col("n_expected"))
        ).first()[0]
        if recall is None or recall >= search.min_recall:
            return search_results, recall
        search = replace(search, overlap=2 * search.overlap, beam=2 * search.beam)
    raise RuntimeError(
        f"the audited recall is only {recall:.3f}; raise cluster_size, overlap or max_attempts"
    )


def _with_link_counts(points: DataFrame, search_results: DataFrame) -> DataFrame:
    counts = search_results.groupBy("point", "vec_id").agg(
        F.sum("n_found").alias("n_found")
    )
    points_with_counts = points.join(counts, ["point", "vec_id"], "left").fillna(
        {"n_found": 0}
    )
    return points_with_counts.withColumn(
        "n_links", F.col("n_found") + F.col("copies") - 1
    )


def _search_clusters(points: DataFrame, search: GraphSearchSettings) -> DataFrame:
    """Return the linked row count and the minimum reachable id for each point and tile in which it has links."""
    tiles = (
        points.select("point", "vec_id", "vector", "copies")
        .join(_build_merged_graph(points, search), ["point", "vec_id"])
        .select("*", F.inline("seats"))
        .withColumn(
            "earlier_cells",
            F.filter("seats.cell", lambda other_cell: other_cell < F.col("cell")),
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_shards") - 1)))
        .withColumn("tile", tile_number("cell", "shard", "other"))
        .drop("cell", "seats", "n_shards")
    )
    search_fn = partial(_search_tile, search=search)
    return stage(
        map_groups(
            tiles, "tile", search_fn, "point long, vec_id long, n_found long, root long"
        )
    )


def _build_merged_graph(points: DataFrame, search: GraphSearchSettings) -> DataFrame:
    """Return each point's `neighbours`, merged across shards, and its cluster and shard assignments (`seats`)."""
    assignments = split_into_overlapping_cells(
        points, search.cluster_size, search.overlap, search.min_cosine
    )
    assignments = assignments.withColumn("cell", F.xxhash64("cell"))
    shard_counts = assignments.groupBy("cell").agg(
        F.ceil(F.count("*") / (2 * search.cluster_size)).alias("n_shards")
    )
    shards = skew_join(assignments, shard_counts, ["cell"]).withColumn(
        "shard", F.pmod("point", "n_shards")
    )
    schema = "point long, vec_id long, cell long, shard long, n_shards long, neighbours array<int>"
    build_fn = partial(_build_shard, search=search)
    adjacency_lists = map_groups(
        shards.withColumn("graph", tile_number("cell", "shard", "shard")),
        "graph",
        build_fn,
        schema,
    )
    return adjacency_lists.groupBy("point", "vec_id").agg(
        F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"),
        F.collect_list(F.struct("cell", "shard", "n_shards")).alias("seats"),
    )


def _node_ids(batch: pa.RecordBatch) -> np.ndarray:
    """Truncate point hashes to 32-bit node ids. A rare collision misdirects one edge but cannot create a false link."""
    return numbers(batch, "point").astype(np.int32)


def _build_shard(
    shard: pa.RecordBatch, search: GraphSearchSettings
) -> Iterator[pa.RecordBatch]:
    shard = shard.sort_by("point")
    graph = proximity_graph.build_graph(
        dequantize_vectors(shard), search.degree, search.alpha, search.seed
    )
    sources, targets = proximity_graph.adjacency_to_edges(graph)
    neighbours = arrays.pack_lists(
        _node_ids(shard)[targets], np.searchsorted(sources, np.arange(len(shard) + 1))
    )
    yield shard.select(["point", "vec_id", "cell", "shard", "n_shards"]).append_column(
        "neighbours", neighbours
    )


def _search_tile(
    tile: pa.RecordBatch, search: GraphSearchSettings
) -> Iterator[pa.RecordBatch]:
    """Search one shard against itself, or two shards of the same cluster against each other."""
    tile = tile.sort_by([("vec_id", "ascending"), ("point", "ascending")])
    exact_vectors = normalize_vectors(tile)
    vectors = exact_vectors.astype(np.float32)
    shards = numbers(tile, "shard")
    target_shards = numbers(tile, "other")
    sources = pc.list_parent_indices(tile["neighbours"]).to_numpy()
    targets = (
        pc.index_in(tile["neighbours"].flatten(), pa.array(_node_ids(tile)))
        .fill_null(-1)
        .to_numpy()
    )
    graph = np.sort(
        proximity_graph.edges_to_adjacency(
            sources[targets >= 0], targets[targets >= 0], len(tile)
        ),
        axis=1,
    )

    is_candidate = np.zeros((len(tile), len(tile)), bool)
    for shard in np.intersect1d(shards, target_shards):
        members = np.flatnonzero(shards == shard)
        queries = np.flatnonzero(target_shards == shard)
        # Each query is also a graph node, so use it as an entry point alongside the medoid.
        entry_points = np.column_stack(
            [
                np.full(
                    len(queries), members[proximity_graph.medoid(vectors[members])]
                ),
                queries,
            ]
        )
        relaxed_threshold = search.min_cosine - _RANGE_SLACK
        is_candidate[queries] = proximity_graph.range_search(
            vectors,
            graph,
            vectors[queries],
            entry_points,
            relaxed_threshold,
            search.beam,
        )
        is_candidate[queries] &= shards == shard
    np.fill_diagonal(is_candidate, False)
    is_candidate |= is_candidate.T

    rows = np.flatnonzero(is_candidate.any(axis=1))
    tile = tile.take(rows)
    exact_vectors = exact_vectors[rows]
    is_linked = (
        is_candidate[np.ix_(rows, rows)]
        & (exact_vectors @ exact_vectors.T >= search.min_cosine)
        & ~_shares_earlier_cluster(tile["earlier_cells"])
    )
    roots = proximity_graph.label_components(*np.nonzero(np.triu(is_linked)), len(tile))
    result_columns = {
        "n_found": is_linked @ numbers(tile, "copies"),
        "root": tile["vec_id"].take(roots),
    }
    yield pa.record_batch(
        {"point": tile["point"], "vec_id": tile["vec_id"]} | result_columns
    ).filter(is_linked.any(axis=1))


def _shares_earlier_cluster(earlier_cells: pa.ListArray) -> np.ndarray:
    """Return a mask of pairs that also share an earlier cluster. They are counted only there, to avoid double counting."""
    cells = earlier_cells.flatten().dictionary_encode()
    membership = np.zeros((len(earlier_cells), len(cells.dictionary)), np.float32)
    membership[
        pc.list_parent_indices(earlier_cells).to_numpy(), cells.indices.to_numpy()
    ] = 1
    return membership @ membership.T > 0


def _audit_sample(points: DataFrame, search: GraphSearchSettings) -> DataFrame:
    """Return exact link counts for at least `audit_linked` linked points, or for all of them if there are fewer."""
    remaining = points = points.drop("proof", "code")
    link_counts: list[Row] = []
    while len(
        sample := remaining.orderBy("point", "vec_id")
        .limit(search.audit_size)
        .toArrow()
    ):
        link_counts += _exact_link_counts(points, sample, search).collect()
        if len(link_counts) >= search.audit_linked or len(sample) < search.audit_size:
            break
        last_key = (
            F.lit(sample[name][-1].as_py()).cast("long").alias(name)
            for name in ("point", "vec_id")
        )
        remaining = points.where(F.struct("point", "vec_id") > F.struct(*last_key))
    return create_result_dataframe(points.sparkSession, link_counts, _LINK_COUNT_SCHEMA)


def _exact_link_counts(
    points: DataFrame, sample: pa.Table, search: GraphSearchSettings
) -> DataFrame:
    """Count the rows of other points linked to each sampled point (`n_expected`) by brute force, omitting zero counts."""

    def count_partition_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(sample), np.int64)
        for batch in batches:
            for cell in pc.unique(
                batch["cell"].filter(pc.is_in(batch["cell"], sample["cell"]))
            ):
                query_indices = np.flatnonzero(pc.equal(sample["cell"], cell))
                queries = sample.take(query_indices)
                candidates = batch.filter(pc.equal(batch["cell"], cell))
                for start in range(0, len(candidates), _AUDIT_BATCH_SIZE):
                    chunk = candidates[start : start + _AUDIT_BATCH_SIZE]
                    is_linked = (
                        normalize_vectors(queries) @ normalize_vectors(chunk).T
                        >= search.min_cosine
                    )
                    is_linked &= numbers(queries, "point")[:, None] != numbers(
                        chunk, "point"
                    )
                    counts[query_indices] += is_linked @ numbers(chunk, "copies")
        sample_counts = sample.select(["point", "vec_id"]).append_column(
            "n_expected", pa.array(counts)
        )
        yield from sample_counts.filter(counts > 0).to_batches()

    partial_counts = points.mapInArrow(count_partition_links, _LINK_COUNT_SCHEMA)
    return partial_counts.groupBy("point", "vec_id").agg(
        F.sum("n_expected").alias("n_expected")
    )
