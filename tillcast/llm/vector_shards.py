"""Partitioning vectors into overlapping clusters of bounded size."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm import arrays
from tillcast.llm.frames import skew_join, stage
from tillcast.operators.joins import repartition_for_fanout

# Maximum branching factor when splitting a cell, and the number of vectors sampled per child to fit the centroids.
_MOST_CHILDREN = 256
_SAMPLE_PER_CHILD = 64
_KMEANS_PASSES = 8


def normalize_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """L2-normalize the vectors in double precision. Scaling by a power of two first avoids overflow when squaring."""
    vectors = (
        pc.list_flatten(rows["vector"])
        .to_numpy()
        .reshape(len(rows), -1)
        .astype(np.float64)
    )
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def quantize_vector(vector: Column) -> Column:
    """Quantize the direction of a finite, non-zero vector to int8, which is precise enough for neighbour search."""

    @F.arrow_udf("binary")
    def encode(vectors: pa.Array) -> pa.Array:
        values = vectors.flatten().to_numpy()
        lengths = pc.list_value_length(vectors).to_numpy()
        offsets = arrays.lengths_to_offsets(lengths)
        max_abs = np.repeat(np.maximum.reduceat(np.abs(values), offsets[:-1]), lengths)
        return arrays.pack_bytes(
            np.rint(values / max_abs * 127).astype(np.int8), offsets
        )

    return encode(vector)


def dequantize_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Decode the `code` column into single-precision unit vectors."""
    vectors = (
        arrays.unpack_bytes(rows["code"])[0]
        .view(np.int8)
        .reshape(len(rows), -1)
        .astype(np.float32)
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def split_into_overlapping_cells(
    points: DataFrame, cell_size: int, overlap: int, min_cosine: float
) -> DataFrame:
    """Reassign each row to up to `overlap` subclusters of its `cell`, of about `cell_size` rows each.

    `points` has columns `point` (a hash identifying the row), `vec_id`, `code` and `cell`. Uses hierarchical spherical
    k-means, with as many levels as the largest cell needs. Centroids with cosine similarity of at least `min_cosine`
    are deduplicated to avoid splitting a dense cluster, so its cell can remain larger than `cell_size`.
    """
    max_count = points.groupBy("cell").count().agg(F.max("count")).first()[0] or 0
    n_levels = (
        math.ceil(math.log(overlap * max_count / cell_size, _MOST_CHILDREN))
        if max_count > cell_size
        else 0
    )
    assigned = points.select("point", "vec_id", "code", "cell")
    schema = assigned.withColumn("cosine", F.lit(None).cast("float")).schema
    for level in range(n_levels):
        n_rows = F.col("count")
        replication_factor = 1 if level else overlap
        n_children = F.ceil(
            (n_rows * replication_factor / cell_size) ** (1 / (n_levels - level))
        )
        n_children = F.when(
            n_rows > cell_size, F.least(n_children, F.lit(_MOST_CHILDREN))
        ).otherwise(1)
        with_counts = skew_join(
            assigned,
            assigned.groupBy("cell").count().withColumn("n_children", n_children),
            ["cell"],
        )
        sample = with_counts.where(
            F.pmod("point", n_rows) < _SAMPLE_PER_CHILD * F.col("n_children")
        )
        centroids = sample.groupBy("cell").applyInArrow(
            lambda group: _fit_centroids(group, min_cosine),
            "cell string, count long, centroids array<float>",
        )

        n_parts = F.ceil(n_rows / cell_size)
        salted = repartition_for_fanout(
            with_counts.withColumn("part", F.pmod("point", n_parts)), "cell", "part"
        )
        replicas = stage(centroids).withColumn(
            "part", F.explode(F.sequence(F.lit(0), n_parts - 1))
        )
        cogrouped = salted.groupBy("cell", "part").cogroup(
            repartition_for_fanout(replicas, "cell", "part").groupBy("cell", "part")
        )
        assigned = cogrouped.applyInArrow(
            lambda group, model: _assign_to_nearest_centroids(group, model, overlap),
            schema,
        )
        if level:
            nearest_first = Window.partitionBy("point", "vec_id").orderBy(
                F.desc("cosine"), "cell"
            )
            assigned = assigned.withColumn(
                "place", F.row_number().over(nearest_first)
            ).where(F.col("place") <= overlap)
        assigned = stage(assigned.select("point", "vec_id", "code", "cell"))
    return assigned


def _fit_centroids(sample: pa.Table, min_cosine: float) -> pa.Table:
    vectors = dequantize_vectors(sample.sort_by("point"))
    centroids = vectors[: sample["n_children"][0].as_py()]
    for _ in range(_KMEANS_PASSES):
        sums = np.zeros_like(centroids)
        np.add.at(sums, (vectors @ centroids.T).argmax(axis=1), vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
        centroids = centroids[
            ~np.tril(centroids @ centroids.T >= min_cosine, -1).any(axis=1)
        ]
    flattened = arrays.pack_lists(centroids.ravel(), np.array([0, centroids.size]))
    return sample.select(["cell", "count"])[:1].append_column("centroids", flattened)


def _assign_to_nearest_centroids(
    rows: pa.Table, model: pa.Table, overlap: int
) -> pa.Table:
    cosines = np.ones((len(rows), 1), np.float32)
    if len(rows) and len(model):
        vectors = dequantize_vectors(rows)
        cosines = (
            vectors
            @ pc.list_flatten(model["centroids"])
            .to_numpy()
            .reshape(-1, vectors.shape[1])
            .T
        )
    children = np.argsort(-cosines, axis=1, kind="stable")[:, :overlap]
    rows = rows.take(np.repeat(np.arange(len(rows)), children.shape[1]))
    cells = pc.binary_join_element_wise(
        rows["cell"], pa.array(children.ravel()).cast(pa.string()), "/"
    )
    assigned = rows.select(["point", "vec_id", "code"]).append_column("cell", cells)
    return assigned.append_column(
        "cosine", pa.array(np.take_along_axis(cosines, children, axis=1).ravel())
    )
