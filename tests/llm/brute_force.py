"""Brute-force reference implementations of the corpus operators."""

import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations, groupby

import numpy as np

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def mask_to_spans(mask: Iterable[bool]) -> list[tuple[int, int]]:
    spans, start = [], 0
    for is_set, run in groupby(mask):
        end = start + len(list(run))
        spans += [(start, end)] * bool(is_set)
        start = end
    return spans


def total_span_length(spans: list[tuple[int, int]]) -> int:
    return sum(end - start for start, end in spans)


def min_component_ids(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    neighbours, component_ids = defaultdict(list), {}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    for root in sorted(node_ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def repeated_substrings(
    texts: list[str | None], window: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Remove every repeated `window`-byte substring and return each text's removed spans and remaining bytes."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + window]
        for data in encoded
        for start in range(len(data) - window + 1)
    )
    results = []
    for data in encoded:
        mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if counts[data[start : start + window]] > 1:
                mask[start : start + window] = b"\1" * window
        results.append(
            (
                mask_to_spans(mask),
                bytes(
                    byte for byte, masked in zip(data, mask, strict=True) if not masked
                ),
            )
        )
    return results


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def jaccard_links(
    texts: dict[int, str | None], width: int, threshold: str
) -> dict[tuple[int, int], float]:
    shingle_sets = {
        doc_id: ngrams
        for doc_id, text in sorted(texts.items())
        if (ngrams := shingles(text, width))
    }
    edges, cutoff = {}, Fraction(threshold)
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if (
            min(len(left), len(right)) * cutoff.denominator
            >= max(len(left), len(right)) * cutoff.numerator
        ):
            overlap = len(left & right)
            if (
                similarity := Fraction(overlap, len(left) + len(right) - overlap)
            ) >= cutoff:
                edges[left_id, right_id] = float(similarity)
    return edges


def cosine_links(
    vectors: np.ndarray, labels: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Return the adjacency matrix of same-label rows with cosine similarity >= `min_cosine`, without self-loops."""
    normalised = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return (
        (normalised @ normalised.T >= min_cosine)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalised), dtype=bool)
    )


def plain_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def contamination(
    texts: list[str | None], items: list[tuple], window: int
) -> list[tuple[int, list, list[str]]]:
    """Return the word count, contaminated spans and matching benchmark item ids for each text."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = plain_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index[tuple(words[start : start + window])].add(item_id)
    results = []
    lengths = {len(ngram) for ngram in ngram_index}
    for words in map(plain_words, texts):
        mask, matched_ids = [False] * len(words), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in ngram_index:
                    mask[start : start + length] = [True] * length
                    matched_ids |= ngram_index[ngram]
        results.append(
            (
                len(words),
                mask_to_spans(mask),
                sorted(str(item) for item in matched_ids - {None}),
            )
        )
    return results


def count_phrases(text: bytes, sample: bytes) -> int:
    """Count phrases in a greedy parse of `text`, each the longest prefix found in `sample` or else a single byte."""
    n_phrases = 0
    while text:
        length = 1
        while length < len(text) and text[: length + 1] in sample:
            length += 1
        text, n_phrases = text[length:], n_phrases + 1
    return n_phrases
