"""Word shingling and Jaccard similarity settings."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tillcast.llm import arrays
from tillcast.llm.words import WHITESPACE, split_words


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two documents match if the Jaccard similarity of their `shingle_words`-word shingles is at least `threshold`.
    Words are split on ASCII whitespace, and A-Z are lowercased. A text shorter than `shingle_words` words yields one
    shingle, and a text with no words matches nothing. A tile holds two slices of a block, each capped at roughly
    `slice_documents` documents or `slice_shingles` shingles; these limits bound task memory and do not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    slice_documents: int = 128
    slice_shingles: int = 1 << 18

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words must be at least 1, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that rounding never drops pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the per-text offsets."""
    words = split_words(texts, WHITESPACE)
    n_words = np.diff(words.offsets)
    # Zero-pad each text, so that one with fewer than `width` words still yields a full shingle.
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(texts))
    padded = np.zeros(words.offsets[-1] + (width - 1) * (len(texts) + 1), np.uint64)
    padded[arrays.concat_ranges(starts, n_words)] = words.hashes()
    hashes = padded
    for shift in range(1, width):
        hashes = arrays.mix64(hashes[:-1]) + padded[shift:]
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    hashes = hashes[arrays.concat_ranges(starts, n_shingles)]
    offsets = arrays.lengths_to_offsets(n_shingles)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_distinct = arrays.is_run_start(hashes)
    is_distinct[offsets[:-1][n_shingles > 0]] = True
    return hashes[is_distinct], arrays.lengths_to_offsets(
        arrays.row_sums(is_distinct, offsets)
    )
