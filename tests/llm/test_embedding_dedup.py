import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.texts import INTERNAL_COLUMN_NAMES, assert_rows, table
from tillcast.llm import embedding_dedup, proximity_graph, vector_shards
from tillcast.llm.embedding_dedup import GraphSearchSettings, near_duplicate_vectors

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>, label int"


def make_clustered_vectors(
    cluster_sizes: list[int], noise: float, n_dimensions: int = 24
) -> np.ndarray:
    rng = np.random.default_rng(5)
    vectors = np.repeat(
        rng.normal(size=(len(cluster_sizes), n_dimensions)), cluster_sizes, axis=0
    )
    return rng.permutation(vectors + noise * rng.normal(size=vectors.shape)).astype(
        np.float32
    )


def search(spark, vectors, labels, settings):
    df = table(
        spark,
        EMBEDDING_SCHEMA,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist(), strict=True),
    )
    return (
        near_duplicate_vectors(df, settings).toPandas().set_index("vec_id").sort_index()
    )


def test_robust_prune_keeps_one_edge_per_direction():
    angles = np.radians([0, 5, 10, 15, -20, -25])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    graph = proximity_graph.robust_prune(
        vectors, np.tile(np.arange(6), (6, 1)), degree=4, alpha=1.2
    )
    assert graph[0].tolist() == [1, 4, -1, -1]


def test_range_search_from_medoid_finds_neighbours_of_unseen_vectors():
    vectors = make_clustered_vectors([6] * 80 + [120], 0.15)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    queries, nodes = vectors[:100], vectors[100:]
    graph = proximity_graph.build_graph(nodes, 16, 1.2, 0)
    entry_points = np.full((100, 1), proximity_graph.medoid(nodes))
    actual = proximity_graph.range_search(
        nodes, graph, queries, entry_points, 0.9, beam=16
    )
    expected = queries @ nodes.T >= 0.9
    assert (
        not (actual & ~expected).any()
        and (actual == expected).all(axis=1).mean() >= 0.9
    )


def test_graph_connects_dense_clusters_within_search_radius():
    rng = np.random.default_rng(2)
    centres = np.repeat(
        rng.normal(size=64) + 0.15 * rng.normal(size=(3, 64)), [40, 100, 110], axis=0
    )
    vectors = np.vstack(
        [centres + 0.01 * rng.normal(size=centres.shape), rng.normal(size=(500, 64))]
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = proximity_graph.build_graph(vectors, 16, 1.2, 0)
    entry_points = np.arange(len(vectors))[:, None]
    actual = proximity_graph.range_search(
        vectors, graph, vectors, entry_points, 0.9, beam=8
    )
    assert np.array_equal(actual, vectors @ vectors.T >= 0.9)


@pytest.mark.parametrize("most_children", [256, 6])
def test_high_recall_and_no_false_positives_near_threshold(
    spark, monkeypatch, most_children
):
    monkeypatch.setattr(vector_shards, "_MOST_CHILDREN", most_children)
    vectors = make_clustered_vectors([1] * 600 + [4] * 250 + [20] * 10, 0.26)
    labels = np.arange(len(vectors)) % 2
    result = search(spark, vectors, labels, GraphSearchSettings(cluster_size=128))
    adjacency = brute_force.cosine_links(vectors, labels, 0.93)
    assert (
        result.n_links <= adjacency.sum(axis=1)
    ).all() and result.n_links.sum() >= 0.97 * adjacency.sum()
    component_ids = brute_force.min_component_ids(result.index, np.argwhere(adjacency))
    assert all(
        component_ids[vec_id] == component_ids[component]
        for vec_id, component in result.component_id.items()
    )
    assert result.audited_recall[0] == pytest.approx(
        (result.n_links / adjacency.sum(axis=1)).mean(), abs=0.02
    )


def test_finds_all_edges_when_skewed_cluster_is_split(spark):
    vectors = make_clustered_vectors([1] * 500 + [300], 0.05)
    vectors = np.vstack([vectors, vectors[:40], vectors[:10]])
    labels = np.zeros(len(vectors), int)
    result = search(spark, vectors, labels, GraphSearchSettings(cluster_size=48))
    adjacency = brute_force.cosine_links(vectors, labels, 0.93)
    assert result.n_links.tolist() == adjacency.sum(axis=1).tolist()
    assert result.component_id.to_dict() == brute_force.min_component_ids(
        result.index, np.argwhere(adjacency)
    )
    assert result.kept.tolist() == (result.component_id == result.index).tolist()


@pytest.mark.parametrize("noise", [1e-6, 1e-3])
def test_finds_all_edges_when_vector_codes_collide(spark, noise):
    vectors = make_clustered_vectors([1] * 300 + [3] * 20 + [70, 250], noise)
    labels = np.zeros(len(vectors), int)
    result = search(spark, vectors, labels, GraphSearchSettings(cluster_size=64))
    assert (
        result.n_links.tolist()
        == brute_force.cosine_links(vectors, labels, 0.93).sum(axis=1).tolist()
    )


def test_failed_recall_audit_retries_with_wider_search_or_raises(spark):
    vectors = make_clustered_vectors([1] * 400, 0, n_dimensions=4)
    labels = np.zeros(400, int)
    low_recall_params = {"cluster_size": 24, "overlap": 1}
    with pytest.raises(RuntimeError, match="audited recall"):
        search(
            spark,
            vectors,
            labels,
            GraphSearchSettings(**low_recall_params, max_attempts=1),
        )
    assert (
        search(
            spark, vectors, labels, GraphSearchSettings(**low_recall_params)
        ).audited_recall[0]
        >= 0.9
    )


def test_audit_sample_grows_until_it_includes_rare_edges(spark, monkeypatch):
    empty_df = table(spark, "point long, vec_id long, n_found long, root long", [])
    monkeypatch.setattr(embedding_dedup, "_search_clusters", lambda *_: empty_df)
    vectors = make_clustered_vectors([1] * 60 + [2], 0.05)
    with pytest.raises(RuntimeError, match="audited recall is only 0.000"):
        search(
            spark,
            vectors,
            np.zeros(len(vectors), int),
            GraphSearchSettings(audit_size=12, max_attempts=1),
        )


def test_audited_recall_is_undefined_without_edges(spark):
    result = search(
        spark,
        make_clustered_vectors([1] * 20, 0),
        np.zeros(20, int),
        GraphSearchSettings(audit_size=10),
    )
    assert result.kept.all() and result.audited_recall.isna().all()


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [1, math.inf]]
    unmatched = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)
    ]
    unmatched += [
        (20, [1, 2], None),
        (21, [1, 2], None),
        (22, [1, 2], 2),
        (23, [1, 2, 0], 1),
    ]
    unmatched += [(24, [-1, -2], 1), (None, [1, 2], 1)]
    matched = [
        (31, [1, 2], 1),
        (31, [1, 2], 1),
        (30, [1e-30, 2e-30], 1),
        (32, [1e38, 2e38], 1),
    ]
    extra_columns = dict.fromkeys(
        {*INTERNAL_COLUMN_NAMES, "vector"} - {"label"}, F.lit("extra")
    )
    result_df = near_duplicate_vectors(
        table(spark, EMBEDDING_SCHEMA, unmatched + matched).withColumns(extra_columns)
    )
    expected = [(row[0], 0, row[0], True) for row in unmatched] + [
        (row[0], 3, 30, row[0] == 30) for row in matched
    ]
    assert_rows(result_df, "vec_id n_links component_id kept", expected)


def test_handles_empty_input(spark):
    assert near_duplicate_vectors(table(spark, EMBEDDING_SCHEMA, [])).collect() == []
