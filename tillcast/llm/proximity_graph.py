"""Single-layer proximity graph over one shard's unit vectors, based on Subramanya et al. ("DiskANN", 2019).

A graph is stored as a matrix with one adjacency list per row, padded with -1.
"""

import numpy as np

from tillcast.llm import arrays

_NODE_BATCH_SIZE = 256
_EDGE_BATCH_SIZE = 1 << 20


def medoid(vectors: np.ndarray) -> int:
    """Return the index of the vector nearest to the mean."""
    return int((vectors @ vectors.mean(axis=0)).argmax())


def edges_to_adjacency(
    sources: np.ndarray,
    targets: np.ndarray,
    n_nodes: int,
    max_degree: int | None = None,
) -> np.ndarray:
    """Convert an edge list to padded adjacency lists, keeping each node's first `max_degree` edges if set."""
    degrees = np.bincount(sources, minlength=n_nodes)
    graph = np.full((n_nodes, max_degree or max(1, degrees.max())), -1)
    source_order = np.argsort(sources, kind="stable")
    slots = arrays.concat_ranges(np.zeros_like(degrees), degrees)
    in_bounds = slots < graph.shape[1]
    graph[sources[source_order[in_bounds]], slots[in_bounds]] = targets[
        source_order[in_bounds]
    ]
    return graph


def adjacency_to_edges(graph: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the source and target of every edge, ordered by source."""
    return np.nonzero(graph >= 0)[0], graph[graph >= 0]


def robust_prune(
    vectors: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
) -> np.ndarray:
    """Select up to `degree` neighbours for each node from its row of candidates.

    Repeatedly select the nearest remaining candidate and prune those that are `alpha` times closer to it than to the
    node. This leaves short edges in many directions and a few long ones, as greedy search requires.
    """
    graph = np.full((len(vectors), degree), -1)
    for start in range(0, len(vectors), _NODE_BATCH_SIZE):
        nodes = np.arange(start, min(start + _NODE_BATCH_SIZE, len(vectors)))
        candidate_ids = candidates[nodes]
        rows = nodes - start
        candidate_vectors = vectors[candidate_ids]
        # For unit vectors, cosine distance is half the squared Euclidean distance.
        pair_dists = 1 - candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
        node_dists = 1 - np.einsum("ncd,nd->nc", candidate_vectors, vectors[nodes])
        node_dists[(candidate_ids < 0) | (candidate_ids == nodes[:, None])] = np.inf
        for slot in range(degree):
            nearest = node_dists.argmin(axis=1)
            graph[nodes, slot] = np.where(
                np.isfinite(node_dists[rows, nearest]), candidate_ids[rows, nearest], -1
            )
            node_dists[
                (alpha**2 * pair_dists[rows, nearest] <= node_dists)
                | (candidate_ids == candidate_ids[rows, nearest, None])
            ] = np.inf
    return graph


def build_graph(
    vectors: np.ndarray, degree: int, alpha: float, seed: int
) -> np.ndarray:
    """Build the graph by pruning nearest neighbours, pruning again with reverse edges, and adding long-range edges.

    In a cluster of more than `degree` nodes, no short edge leaves the cluster. Long-range edges therefore have a
    separate budget. Their candidates are sampled log-uniformly by rank to reach the next cluster at any cluster size.
    """
    n_nodes = len(vectors)
    n_nearest = min(len(vectors), 2 * degree)
    distance_order = np.argsort(-(vectors @ vectors.T), axis=1)
    local_graph = robust_prune(vectors, distance_order[:, :n_nearest], degree, 1.0)
    sources, targets = adjacency_to_edges(local_graph)
    reverse_graph = edges_to_adjacency(targets, sources, n_nodes, 2 * degree)
    local_graph = robust_prune(
        vectors, np.hstack([local_graph, reverse_graph]), degree, alpha
    )
    ranks = n_nearest * (n_nodes / n_nearest) ** np.random.default_rng(seed).random(
        (n_nodes, degree)
    )
    long_range_candidates = np.take_along_axis(
        distance_order, np.minimum(ranks.astype(int), n_nodes - 1), axis=1
    )
    return np.hstack(
        [
            local_graph,
            robust_prune(vectors, long_range_candidates, -(-degree // 4), alpha),
        ]
    )


def range_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    min_cosine: float,
    beam: int,
) -> np.ndarray:
    """Return a query-by-node mask of the nodes found with cosine similarity of at least `min_cosine`.

    Run a greedy beam search from each query's row of `entry_points`. Then expand breadth-first from every in-range
    node, following edges in both directions until no new in-range node is found.
    """
    visited, in_range = np.zeros((2, len(queries), len(vectors) + 1), bool)
    # Padding (-1) indexes the last column. Mark it as visited so that it is always skipped.
    visited[:, -1] = True

    def visit(query_ids: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        cosines = np.einsum("nd,nd->n", queries[query_ids], vectors[nodes])
        visited[query_ids, nodes], in_range[query_ids, nodes] = (
            True,
            cosines >= min_cosine,
        )
        return cosines

    active = np.arange(len(queries))
    candidates = entry_points
    nodes, cosines = np.full((len(queries), beam), -1), np.full(
        (len(queries), beam), -np.inf, np.float32
    )
    pending = np.zeros(nodes.shape, bool)
    while len(active):
        unvisited = ~visited[active[:, None], candidates]
        scores = np.full(candidates.shape, -np.inf, np.float32)
        scores[unvisited] = visit(
            active[np.nonzero(unvisited)[0]], candidates[unvisited]
        )
        top_k = np.argsort(-np.hstack([cosines, scores]), axis=1)[:, :beam]
        pairs = (nodes, candidates), (cosines, scores), (pending, unvisited)
        nodes, cosines, pending = (
            np.take_along_axis(np.hstack(pair), top_k, axis=1) for pair in pairs
        )
        is_active = pending.any(axis=1)
        active, nodes, cosines, pending = (
            active[is_active],
            nodes[is_active],
            cosines[is_active],
            pending[is_active],
        )
        next_index = np.arange(len(active)), pending.argmax(axis=1)
        pending[next_index], candidates = False, graph[nodes[next_index]]

    sources, targets = adjacency_to_edges(graph)
    sources, targets = np.divmod(
        np.union1d(sources << 32 | targets, targets << 32 | sources), 1 << 32
    )
    offsets = np.searchsorted(sources, np.arange(len(vectors) + 1))
    expanded = np.zeros_like(in_range)
    while (frontier := in_range & ~expanded).any():
        expanded |= frontier
        query_ids, nodes = np.nonzero(frontier)
        degrees = np.diff(offsets)[nodes]
        reached = np.zeros_like(visited)
        for batch in arrays.bounded_slices(
            arrays.lengths_to_offsets(degrees), _EDGE_BATCH_SIZE
        ):
            neighbours = targets[
                arrays.concat_ranges(offsets[nodes[batch]], degrees[batch])
            ]
            reached[np.repeat(query_ids[batch], degrees[batch]), neighbours] = True
        query_ids, nodes = np.nonzero(reached & ~visited)
        for start in range(0, len(nodes), _NODE_BATCH_SIZE**2):
            visit(
                query_ids[start : start + _NODE_BATCH_SIZE**2],
                nodes[start : start + _NODE_BATCH_SIZE**2],
            )
    return in_range[:, :-1]


def label_components(
    sources: np.ndarray, targets: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Label each node of an undirected graph with the smallest node index in its connected component."""
    roots = np.arange(n_nodes)
    while len(sources):
        np.minimum.at(roots, np.maximum(sources, targets), np.minimum(sources, targets))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        roots_differ = roots[sources] != roots[targets]
        sources = roots[sources[roots_differ]]
        targets = roots[targets[roots_differ]]
    return roots
