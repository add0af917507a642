"""Vectorized word splitting for a batch of texts, without allocating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillcast.llm.arrays import (
    sliding_uint64,
    lengths_to_offsets,
    pack_bytes,
    concat_ranges,
    row_sums,
    mix64,
    unpack_bytes,
)

# Separators are ASCII, so splitting UTF-8 bytes never breaks a multi-byte character.
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
_PREFIX_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts. `bounds` holds byte offsets into `letters`, and `offsets` per-text word offsets."""

    letters: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    def as_arrow(self) -> pa.Array:
        return pack_bytes(self.letters, self.bounds)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning each word's index and the vocabulary."""
        encoded = self.as_arrow().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        chunks = sliding_uint64(self.letters)
        starts = self.bounds[:-1]
        lengths = np.diff(self.bounds)
        hashes = mix64(
            chunks[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_tail_chunks)
        byte_offsets = 8 * concat_ranges(np.ones_like(n_tail_chunks), n_tail_chunks)
        tail_chunks = (
            chunks[starts[word_idx] + byte_offsets]
            & _PREFIX_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
        )
        hashes[long_words] += row_sums(
            mix64(mix64(tail_chunks) + byte_offsets.view(np.uint64)),
            lengths_to_offsets(n_tail_chunks),
        )
        return mix64(hashes)


def split_words(texts: pa.Array, separators: bytes, lower: bool = True) -> Words:
    """Split texts into maximal runs of non-separator bytes, lowercasing A-Z if `lower` is set. Nulls yield no words."""
    data, offsets = unpack_bytes(texts)
    raw = data.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(code not in separators for code in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    letters = raw.translate(bytes(range(256)).lower() if lower else None, separators)
    return Words(
        np.frombuffer(letters, np.uint8),
        lengths_to_offsets(ends + 1 - starts),
        np.searchsorted(starts, offsets),
    )
