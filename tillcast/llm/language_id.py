"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's sample. The phrase count times the log of
the sample length estimates the bits needed to encode the text in that language, and the lowest cost is the prediction.
Texts are lower-cased first, and each run of non-letter characters is replaced with a single space.
"""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.columns import unique_column_name
from tillcast.llm import arrays
from tillcast.llm.batches import annotate_texts
from tillcast.llm.sampling import SampleBounds, bounded_sample, sampling_columns

UNDETERMINED = "und"
# Texts are split into lanes of this many bytes for vectorised parsing. Phrases never cross a lane boundary.
LANE_BYTES = 256
_LANE_BATCH_SIZE = 1 << 14
_SEPARATOR_PATTERN = r"[^\pL\pM ][^\pL\pM]*| [^\pL\pM]+"
_MAX_SAMPLE_DOCUMENTS = 1000


def normalise_texts(texts: pa.Array) -> pa.Array:
    """Lower-case the texts and replace each run of non-letter characters with a single space."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), _SEPARATOR_PATTERN, " ")


def build_suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Return the transitions of each state. Paths from state 0 correspond exactly to the substrings of `sample`."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last_state = 0
    for byte in sample:
        state, new_state = last_state, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[last_state] + 1)
        last_state = new_state
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = new_state
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[new_state] = target = transitions[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[new_state] = suffix_links[target] = clone
            while state >= 0 and transitions[state].get(byte) == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    return transitions


class PhraseCounter:
    """Counts phrases using a sample's suffix automaton. A byte that cannot extend the match starts a new phrase.

    Each transition table entry is twice the next state's row offset, plus 1 if a phrase starts. Column 0 is for zero
    padding and column 1 for bytes missing from the sample. The last state cannot extend any match.
    """

    def __init__(self, sample: bytes):
        transitions = build_suffix_automaton(sample)
        alphabet = sorted(set(sample))
        self.bits_per_phrase = np.log2(len(sample) + 1)
        self.columns = np.ones(256, np.uint8)
        self.columns[0], self.columns[alphabet] = 0, 2 + np.arange(len(alphabet))
        width = len(alphabet) + 2
        self.start = len(transitions) * width
        edges = np.array(
            [
                (state, *edge)
                for state, outgoing in enumerate(transitions)
                for edge in outgoing.items()
            ]
        )
        table = np.full((len(transitions) + 1, width), 2 * self.start + 1, np.int32)
        table[:, self.columns[list(transitions[0])]] = (
            2 * width * np.array(list(transitions[0].values())) + 1
        )
        table[edges[:, 0], self.columns[edges[:, 1]]] = 2 * width * edges[:, 2]
        table[:, 0] = 2 * width * np.arange(len(table))
        self.table = table.ravel()

    def count(self, lanes: np.ndarray) -> np.ndarray:
        """Count the phrases in each lane, given a byte matrix with one lane per column."""
        row_offsets = np.full(lanes.shape[1], self.start, np.int32)
        counts = np.zeros(lanes.shape[1], np.int32)
        for current_bytes in lanes:
            entries = self.table.take(row_offsets + self.columns.take(current_bytes))
            counts += entries & 1
            row_offsets = entries >> 1
        return counts


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one phrase counter per language, ordered by language name."""

    counters: dict[str, PhraseCounter]

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add each text's predicted language as `lang_pred`, along with `score` and `fit`, both between 0 and 1.

        `score` is the fraction of bits saved over the second-best language, so it is low for mixed-language text.
        `fit` is the fraction that each lane's best language saves over the raw bytes, so it is low only for gibberish
        or an unknown script.

        Ties are broken by language name. Null texts and texts without letters are labelled `und` with both metrics
        set to 0, as is every text if the model has no languages.
        """
        fields = "lang_pred: string, score: double, fit: double"
        return annotate_texts(
            docs, self._predict, fields, LANE_BYTES * _LANE_BATCH_SIZE // 2
        )

    def keep_identified(
        self, docs: DataFrame, languages: Collection[str] = (), min_fit: float = 0.2
    ) -> DataFrame:
        """Filter to rows predicted as one of `languages` with a `fit` of at least `min_fit`.

        `languages` defaults to all of the model's languages. If the model has none, `docs` is returned unchanged.
        """
        if not self.counters:
            return docs
        row_col = unique_column_name(docs, "_row")
        predictions = self.identify(docs.select(F.struct("*").alias(row_col), "text"))
        is_target_language = F.col("lang_pred").isin(*(languages or self.counters))
        return predictions.where(is_target_language & (F.col("fit") >= min_fit)).select(
            f"{row_col}.*"
        )

    def phrase_counts(
        self, normalised_texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the phrase counts by language and lane, the lane lengths in bytes, and each text's lane offsets."""
        data, offsets = arrays.unpack_bytes(normalised_texts)
        n_lanes = -(-np.diff(offsets) // LANE_BYTES)
        starts = np.repeat(offsets[:-1], n_lanes) + LANE_BYTES * arrays.concat_ranges(
            np.zeros_like(n_lanes), n_lanes
        )
        lengths = np.diff(starts, append=len(data))
        windows = np.lib.stride_tricks.sliding_window_view(
            np.pad(data, (0, LANE_BYTES)), LANE_BYTES
        )
        counts = np.zeros((len(self.counters), len(starts)), np.int64)
        for batch_start in range(0, len(starts), _LANE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _LANE_BATCH_SIZE)
            lanes = windows[starts[batch]] * (
                np.arange(LANE_BYTES) < lengths[batch, None]
            )
            lanes = np.ascontiguousarray(lanes.T)
            for language_counts, counter in zip(
                counts, self.counters.values(), strict=True
            ):
                language_counts[batch] = counter.count(lanes)
        return counts, lengths, arrays.lengths_to_offsets(n_lanes)

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        normalised_texts = normalise_texts(texts.fill_null(""))
        has_letter = pc.match_substring_regex(normalised_texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        counts, lengths, offsets = self.phrase_counts(normalised_texts)
        lane_bits = [
            row * counter.bits_per_phrase
            for row, counter in zip(counts, self.counters.values(), strict=True)
        ]
        text_bits = [arrays.row_sums(bits, offsets) for bits in lane_bits]
        raw_bits = arrays.row_sums(8.0 * lengths, offsets)
        best_lane_bits = arrays.row_sums(
            np.min([*lane_bits, 8.0 * lengths], axis=0), offsets
        )
        best_bits, second_best_bits = np.sort([*text_bits, raw_bits, raw_bits], axis=0)[
            :2
        ]
        label_indices = np.where(
            has_letter,
            np.argmin(text_bits, axis=0) if text_bits else 0,
            len(self.counters),
        )
        return arrays.pack_structs(
            lang_pred=pa.array([*self.counters, UNDETERMINED]).take(label_indices),
            score=has_letter * (1 - best_bits / np.maximum(second_best_bits, 1)),
            fit=has_letter * (1 - best_lane_bits / np.maximum(raw_bits, 1)),
        )


def fit_languages(
    labelled_docs: DataFrame, sample_bytes: int = 1 << 15, max_languages: int = 64
) -> LanguageModel:
    """Fit a model on the `text` and `lang` columns, ignoring rows with a null language or no letters.

    Each language's sample has at most `sample_bytes` bytes, drawn evenly from a few hundred of its distinct texts.
    Its transition table uses about 200 bytes per sample byte in every task, so input with more than `max_languages`
    languages is rejected.
    """
    rows = labelled_docs.select(
        F.col("lang").cast("string").alias("label"), F.col("text").cast("string")
    )
    valid_rows = rows.where(F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}"))
    bounds = SampleBounds(max_languages, _MAX_SAMPLE_DOCUMENTS, 16 * sample_bytes)
    sample = bounded_sample(
        rows, valid_rows.select("label", *sampling_columns()), F.col("label"), bounds
    )
    counters = {}
    for language in sorted(sample["label"].unique().to_pylist()):
        texts = normalise_texts(
            sample["text"].filter(pc.equal(sample["label"], language))
        )
        counters[language] = PhraseCounter(
            _sample_excerpts(arrays.unpack_bytes(texts)[0], sample_bytes)
        )
    return LanguageModel(counters)


def _sample_excerpts(data: np.ndarray, max_bytes: int) -> bytes:
    """Concatenate evenly spaced excerpts, so that a single outlier document cannot dominate the sample."""
    if len(data) <= max_bytes:
        return data.tobytes()
    chunks = np.array_split(data, max(1, max_bytes // LANE_BYTES))
    return b"".join(chunk[: min(LANE_BYTES, max_bytes)].tobytes() for chunk in chunks)
