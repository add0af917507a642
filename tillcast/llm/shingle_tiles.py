"""Similarity search within one tile of texts. Each row is compared with its `other` slice, which may be its own."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillcast.llm.batches import numbers
from tillcast.llm.divide_skip import InvertedIndex
from tillcast.llm.shingles import SimilarityConfig, compute_shingle_sets


def all_links(
    tile: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield every similar pair with its Jaccard similarity."""
    ids = numbers(tile, "doc_id")
    for index, query, candidate_mask in _iter_index_queries(
        tile, similarity, by_slice=True
    ):
        matches, overlaps = index.search(query, candidate_mask)
        yield pa.record_batch(
            {
                "class_id": np.minimum(ids[matches], ids[query]),
                "other_id": np.maximum(ids[matches], ids[query]),
                "jaccard": overlaps
                / (index.sizes[matches] + index.sizes[query] - overlaps),
            }
        )


def spanning_links(
    tile: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each document to the minimum id in its connected component, excluding self-loops."""
    ids = numbers(tile, "doc_id")
    components = _find_connected_components(tile, similarity, by_slice=True)
    yield pa.record_batch({"doc_id": ids, "other_id": components}).filter(
        components != ids
    )


def search_slice(
    tile: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield edges as in `spanning_links`, across all rows of one slice and its block's pivots.

    If the block has multiple slices, every row of this slice is also returned with its text and a `settled` flag,
    set if it is connected to the largest pivot component. The pivots' components are computed separately, so that
    all slices choose the same representative for the largest one.
    """
    ids = numbers(tile, "doc_id")
    components = _find_connected_components(tile, similarity, by_slice=False)
    is_settled = np.zeros(len(tile), bool)
    pivots = np.flatnonzero(numbers(tile, "is_pivot"))
    if len(pivots):
        roots, sizes = np.unique(
            _find_connected_components(tile.take(pivots), similarity, by_slice=False),
            return_counts=True,
        )
        is_settled = components == components[ids == roots[sizes.argmax()]][0]
    in_next_pass = (numbers(tile, "n_slices") > 1) & (
        numbers(tile, "slice") == numbers(tile, "other")
    )
    passthrough = {name: tile[name] for name in ("block", "n_shingles", "draw")}
    result = {
        "settled": is_settled,
        "text": pc.if_else(in_next_pass, tile["text"], None),
    }
    yield pa.record_batch(
        {"doc_id": ids, "other_id": components} | passthrough | result
    ).filter(in_next_pass | (components != ids))


def _iter_index_queries(
    tile: pa.RecordBatch, similarity: SimilarityConfig, by_slice: bool
) -> Iterator[tuple[InvertedIndex, int, np.ndarray]]:
    """Yield each set as a query against the larger sets, which maximizes the required overlap."""
    index = InvertedIndex(
        *compute_shingle_sets(tile["text"], similarity.shingle_words), similarity.ratio
    )
    slices = numbers(tile, "slice")
    other_slices = numbers(tile, "other")
    is_larger = np.zeros(len(tile), bool)
    for query in np.argsort(-index.sizes):
        if is_larger.any():
            yield index, query, (
                is_larger & (slices == other_slices[query]) if by_slice else is_larger
            )
        is_larger[query] = True


def _find_connected_components(
    tile: pa.RecordBatch, similarity: SimilarityConfig, by_slice: bool
) -> np.ndarray:
    """Return the minimum id in each row's connected component. Rows that are already connected are not compared."""
    components = numbers(tile, "doc_id").copy()
    for index, query, candidate_mask in _iter_index_queries(tile, similarity, by_slice):
        # Try one candidate first: among near-duplicates it usually matches, so the rest of its component is skipped.
        for max_candidates in (1, None):
            if (
                unconnected := candidate_mask & (components != components[query])
            ).any():
                matches, _ = index.search(query, unconnected, max_candidates)
                for component in set(components[matches].tolist()):
                    min_id, max_id = sorted((component, components[query]))
                    components[components == max_id] = min_id
    return components
