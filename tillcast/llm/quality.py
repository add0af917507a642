"""A fastText-style quality classifier using supervised subword embeddings (Joulin et al., "Bag of tricks", 2017).

Word unigrams, bigrams and character n-grams are hashed to rows of a learned embedding table. Each document's
embeddings are mean-pooled, and a softmax layer produces the label probabilities. Case and punctuation are
preserved because they are strong signals of text quality.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm import arrays
from tillcast.llm.batches import annotate_texts, text_slices
from tillcast.llm.sampling import SampleBounds, bounded_sample, sampling_columns
from tillcast.llm.words import WHITESPACE, split_words

# Reserved embedding rows. _END_OF_TEXT ends every document, which defines the mean for empty texts and signals short
# ones. _REPEATED_WORD replaces the n-grams of a word that repeats the previous word, which they cannot capture.
_END_OF_TEXT = 0
_REPEATED_WORD = 1
_N_RESERVED = 2


@dataclass(frozen=True)
class QualitySettings:
    """Model and training hyperparameters. Training uses at most `max_examples` texts and about `max_bytes` of text."""

    n_buckets: int = 1 << 18
    n_dimensions: int = 8
    character_ngrams: tuple[int, ...] = (3, 4)
    n_steps: int = 20_000
    learning_rate: float = 2.0
    max_examples: int = 4000
    max_bytes: int = 16 << 20
    seed: int = 42


class SubwordFeatures:
    """Hashed feature ids (embedding rows) for a batch of texts. Character n-grams are stored once per distinct word."""

    def __init__(self, texts: pa.Array, settings: QualitySettings):
        self.settings = settings
        words = split_words(texts, WHITESPACE, lower=False)
        self.offsets = words.offsets
        self.words, vocabulary = words.numbered()
        self.subwords, self.subword_offsets = self._character_ngrams(vocabulary)
        hashes = words.hashes()
        prev_hashes = np.roll(hashes, 1)
        # Precede each text's first word with a sentinel so that bigrams do not cross text boundaries.
        prev_hashes[self.offsets[:-1][np.diff(self.offsets) > 0]] = 1
        self.repeats = hashes == prev_hashes
        self.word_rows, self.pair_rows = self._rows(hashes), self._rows(
            arrays.mix64(prev_hashes) + hashes
        )
        self.n_subwords = np.diff(self.subword_offsets)[self.words]

    def _rows(self, hashes: np.ndarray) -> np.ndarray:
        n_buckets = np.uint64(self.settings.n_buckets)
        return ((hashes >> np.uint64(32)) * n_buckets >> np.uint64(32)).view(
            np.int64
        ) + _N_RESERVED

    def _character_ngrams(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return character n-gram feature ids and per-word offsets. Spaces on both sides mark word boundaries."""
        padded = (
            b" "
            + arrays.unpack_bytes(pc.binary_join_element_wise(vocabulary, b"", b" "))[
                0
            ].tobytes()
        )
        code_points = np.frombuffer(
            padded.decode(errors="replace").encode("utf-32-le"), "<u4"
        ).astype(np.uint64)
        spaces = np.flatnonzero(code_points == ord(" "))
        max_sizes = np.repeat(spaces[1:], np.diff(spaces)) - np.arange(spaces[-1]) + 1
        sizes = np.array(sorted(self.settings.character_ngrams))
        hashes = np.zeros(len(max_sizes), np.uint64)
        feature_ids = []
        for size in range(1, sizes[-1] + 1):
            hashes = arrays.mix64(hashes + np.roll(code_points, 1 - size)[:-1])
            if size in sizes:
                feature_ids.append(self._rows(hashes))
        n_ngrams = np.maximum(np.diff(spaces)[:, None] + 2 - sizes, 0).sum(axis=1)
        return np.column_stack(feature_ids)[
            max_sizes[:, None] >= sizes
        ], arrays.lengths_to_offsets(n_ngrams)

    def means(self, values: np.ndarray) -> np.ndarray:
        """Return the mean of `values` over each text's features."""
        subword_sums = arrays.row_sums(values[self.subwords], self.subword_offsets)[
            self.words
        ]
        word_sums = np.where(
            self.repeats, self.n_subwords * values[_REPEATED_WORD], subword_sums
        )
        word_sums += values[self.word_rows] + values[self.pair_rows]
        n_features = arrays.row_sums(self.n_subwords + 2, self.offsets) + 1
        return (
            arrays.row_sums(word_sums, self.offsets) + values[_END_OF_TEXT]
        ) / n_features

    def bag(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return one text's distinct feature ids and their relative frequencies."""
        span = slice(self.offsets[text_index], self.offsets[text_index + 1])
        subwords = self.subwords[
            arrays.concat_ranges(
                self.subword_offsets[self.words[span]], self.n_subwords[span]
            )
        ]
        subwords[np.repeat(self.repeats[span], self.n_subwords[span])] = _REPEATED_WORD
        feature_ids = np.concatenate(
            [subwords, self.word_rows[span], self.pair_rows[span], [_END_OF_TEXT]]
        )
        unique_ids, counts = np.unique(feature_ids.astype(np.int32), return_counts=True)
        return unique_ids, (counts / len(feature_ids)).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier: the embedding table and the softmax weights for labels 0 and 1."""

    settings: QualitySettings
    embeddings: np.ndarray
    output: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability of label 1 given the full text. Null text is treated as empty."""
        # A two-class softmax depends only on the logit difference, which is linear in the embeddings.
        settings = self.settings
        margins = self.embeddings @ (self.output[1] - self.output[0])

        def score_block(texts: pa.Array) -> pa.StructArray:
            margin = SubwordFeatures(texts, settings).means(margins.astype(np.float64))
            return arrays.pack_structs(score=0.5 + 0.5 * np.tanh(margin / 2))

        return annotate_texts(docs, score_block, "score: double")


def fit_quality(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Train the classifier with SGD on a bounded sample of the documents that have a `quality` value in `labels`.

    Labels other than 0 or 1 and rows with a null `doc_id` are ignored. A text contributes one example per label.
    With no training examples, every text scores 0.5.
    """
    valid_labels = labels.where(F.col("quality").isin(0, 1)).select(
        "doc_id", F.col("quality").cast("int").alias("label")
    )
    candidates = docs.select("doc_id", *sampling_columns()).join(valid_labels, "doc_id")
    sample = bounded_sample(
        docs,
        candidates,
        F.lit(0),
        SampleBounds(1, settings.max_examples, settings.max_bytes),
    )
    texts, bags = sample["text"].combine_chunks(), []
    for block in text_slices(texts):
        features = SubwordFeatures(texts[block], settings)
        bags += [
            features.bag(text_index) for text_index in range(block.stop - block.start)
        ]
    return _run_sgd(bags, sample["label"].to_pylist(), settings)


def _run_sgd(
    bags: list[tuple[np.ndarray, np.ndarray]],
    labels: list[int],
    settings: QualitySettings,
) -> QualityModel:
    """Train on one example per step, reshuffling each epoch and decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(settings.seed)
    n_dimensions = settings.n_dimensions
    # Zero-initialise the embeddings so that n-grams unseen in training favour neither label.
    embeddings = np.zeros((settings.n_buckets + _N_RESERVED, n_dimensions), np.float32)
    output_weights = rng.normal(0, n_dimensions**-0.5, (2, n_dimensions)).astype(
        np.float32
    )
    remaining_indices: list[int] = []
    for step in range(settings.n_steps if bags else 0):
        remaining_indices = remaining_indices or rng.permutation(len(bags)).tolist()
        example_index = remaining_indices.pop()
        feature_ids, frequencies = bags[example_index]
        vectors = embeddings.take(feature_ids, axis=0)
        mean = frequencies @ vectors
        logits = output_weights @ mean
        exp_logits = np.exp(logits - logits.max())
        error = exp_logits / exp_logits.sum()
        error[labels[example_index]] -= 1
        error *= settings.learning_rate * (1 - step / settings.n_steps)
        embeddings[feature_ids] = vectors - frequencies[:, None] * (
            error @ output_weights
        )
        output_weights -= error[:, None] * mean / (1 + mean @ mean)
    return QualityModel(settings, embeddings, output_weights)
