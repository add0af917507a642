"""Tokenization with a `tokenizers` vocabulary, using a per-task cache to avoid re-encoding repeated words."""

import json
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillcast.llm import arrays

_MAX_CACHED_TOKENS = 1 << 22
_WORD_BATCH_SIZE = 1 << 11
_WORDS_PER_TEXT = 64


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


class WordwiseTokenizer:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, several times faster.

    A byte-level tokenizer pre-tokenizes text with a fixed regex and never merges across those boundaries. This class
    splits texts where that regex is guaranteed to split, and caches the token ids of each piece. With any other kind
    of tokenizer, it falls back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        pre_tokenizer = (
            json.loads(self.tokenizer.pre_tokenizer.__getstate__())
            if self.tokenizer.pre_tokenizer
            else {}
        )
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self.cuts_words = (
            self.tokenizer.normalizer is None
            and (
                pre_tokenizer.get("type"),
                pre_tokenizer.get("use_regex"),
                pre_tokenizer.get("add_prefix_space"),
            )
            == ("ByteLevel", True, False)
            and not any(
                token.lstrip or token.rstrip or set(token.content) & set(" \n.,")
                for token in added_tokens
            )
        )
        # UTF-8 whitespace starts with a byte up to 0x20 or one of these four. Added tokens are split off first.
        unsafe_bytes = bytes(
            [
                *range(0x21),
                0xC2,
                0xE1,
                0xE2,
                0xE3,
                *(token.content.encode()[0] for token in added_tokens),
            ]
        )
        self.starts_word = ~_build_byte_mask(unsafe_bytes)
        # A byte-level vocabulary represents each byte as one character.
        lengths = {
            token_id: len(token)
            for token, token_id in self.tokenizer.get_vocab().items()
        }
        lengths |= {
            self.tokenizer.token_to_id(token.content): len(token.content.encode())
            for token in added_tokens
        }
        self.token_bytes = np.bincount(list(lengths), list(lengths.values())).astype(
            np.int64
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the uint32 token ids of all texts, and the per-text offsets. Nulls are treated as empty texts."""
        data, offsets = arrays.unpack_bytes(texts)
        if not self.cuts_words:
            return self._encode_whole(data, offsets)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[self._safe_cuts(data)] = True
        bounds = np.flatnonzero(is_boundary)
        words = arrays.pack_bytes(data, bounds).dictionary_encode()
        cache_indices = self._places(words.dictionary)[words.indices.to_numpy()]
        n_ids = np.diff(self.id_offsets)[cache_indices]
        ids = self.ids[arrays.concat_ranges(self.id_offsets[cache_indices], n_ids)]
        return ids, arrays.lengths_to_offsets(n_ids)[np.searchsorted(bounds, offsets)]

    def _encode_whole(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        texts = arrays.pack_bytes(data, offsets).cast(pa.string()).to_pylist()
        ids = [
            encoded.ids
            for encoded in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), "<u4"), arrays.lengths_to_offsets(
            [*map(len, ids)]
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of `words` and the token count per word.

        Call overhead costs as much as encoding a word, so words that begin at a safe split point are concatenated.
        Word boundaries are then recovered from the tokens' byte lengths.
        """
        data, offsets = arrays.unpack_bytes(words)
        starts = offsets[:-1]
        can_concat = (data[starts] == ord(" ")) & self.starts_word[
            data[np.minimum(starts + 1, offsets[1:] - 1)]
        ]
        can_concat[::_WORDS_PER_TEXT] = False
        ids, _ = self._encode_whole(data, offsets[np.append(~can_concat, True)])
        return ids, np.diff(
            np.searchsorted(arrays.lengths_to_offsets(self.token_bytes[ids]), offsets)
        )

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Find split points: before a word's leading space, between a letter and `.` or `,`, and after a lone newline."""
        inner = data[1:-1]
        is_letter = _build_byte_mask(string.ascii_letters.encode())
        spaces, newlines = (np.flatnonzero(inner == ord(char)) + 1 for char in " \n")
        punct = np.flatnonzero((inner == ord(".")) | (inner == ord(","))) + 1
        is_lone = (
            _build_byte_mask(bytes(range(0x21, 0x7F)))[data[newlines - 1]]
            & self.starts_word[data[newlines + 1]]
        )
        splits = (
            spaces[self.starts_word[data[spaces + 1]]],
            punct[is_letter[data[punct - 1]]],
            newlines[is_lone] + 1,
        )
        return np.concatenate(splits)

    def _forget(self) -> None:
        self.words, self.ids, self.id_offsets = (
            pa.array([], pa.binary()),
            np.empty(0, "<u4"),
            np.zeros(1, np.int64),
        )

    def _places(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct `words`, encoding and caching any misses."""
        if len(self.ids) > _MAX_CACHED_TOKENS:
            self._forget()
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[
            pc.index_in(self.words, words).fill_null(len(words)).to_numpy()
        ] = np.arange(len(self.words))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(self.words) + np.arange(len(misses))
        batches = (
            words.take(misses[start : start + _WORD_BATCH_SIZE])
            for start in range(0, len(misses), _WORD_BATCH_SIZE)
        )
        ids, n_ids = zip(
            (self.ids, np.diff(self.id_offsets)),
            *map(self._encode_words, batches),
            strict=True
        )
        self.words = pa.concat_arrays([self.words, words.take(misses)])
        self.ids, self.id_offsets = np.concatenate(ids), arrays.lengths_to_offsets(
            np.concatenate(n_ids)
        )
        return cache_indices
