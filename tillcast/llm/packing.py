"""Packing of tokenized documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

Each task packs its own partition in a streaming pass, so there is no shuffle and tokens are buffered only briefly.
"""

import os
from collections import defaultdict, deque
from collections.abc import Iterator
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm import arrays
from tillcast.llm.batches import text_blocks
from tillcast.llm.tokenizing import WordwiseTokenizer

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, padded_length long,"
    " ids binary"
)
_SEQUENCES_PER_TASK = 1 << 36
_TEXT_BATCH_BYTES = 4 << 20


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token offset `start`."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def part(self, start: int, end: int | None = None) -> "Piece":
        return Piece(
            self.doc_id, self.doc_tokens, self.start + start, self.ids[start:end].copy()
        )


class SumOfSquaresPacker:
    """Packs pieces into context windows, minimising the sum over fill levels of (open windows at that level)^2.

    This spreads open windows across as many fill levels as possible, so later pieces are likely to fill one exactly.
    """

    def __init__(self, capacity: int):
        self.capacity, self.n_open = capacity, 0
        self.counts = np.zeros(capacity + 1, np.int64)
        self.windows: dict[int, list[list[Piece]]] = defaultdict(list)

    def best_level(self, size: int) -> int:
        """Return the fill level of the best window for `size` tokens, or 0 for a new one. Ties go to the fullest."""
        source_counts = self.counts[: self.capacity - size + 1]
        target_counts = self.counts[size:]
        cost_delta = np.where(
            source_counts > 0, 2.0 * (target_counts - source_counts + 1), np.inf
        )
        cost_delta[0] = 2 * target_counts[0] + 1
        # A window that becomes full no longer contributes to the cost.
        cost_delta[-1] -= 1
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def place(self, piece: Piece) -> list[list[Piece]]:
        """Add a piece of at most `capacity` tokens to the best window. Return `[window]` if it is full, else `[]`."""
        level = self.best_level(len(piece.ids)) if len(piece.ids) < self.capacity else 0
        window = []
        if level:
            window = self.windows[level].pop()
            self.counts[level] -= 1
            self.n_open -= 1
        return self.keep([*window, piece], level + len(piece.ids))

    def keep(self, window: list[Piece], level: int) -> list[list[Piece]]:
        """Return `[window]` if the window is full. Otherwise keep it open at its fill level and return `[]`."""
        if level == self.capacity:
            return [window]
        self.windows[level].append(window)
        self.counts[level] += 1
        self.n_open += 1
        return []

    def close(self) -> list[list[Piece]]:
        """Flush all open windows, splitting the emptiest to fill the fullest. Only the last may be partially filled."""
        pending = deque(
            window
            for level in sorted(self.windows)
            for window in self.windows.pop(level)
        )
        self.counts[:], self.n_open = 0, 0
        closed = []
        while pending:
            window = pending.pop()
            remaining_capacity = self.capacity - sum(len(piece.ids) for piece in window)
            while remaining_capacity and pending:
                piece = pending[0].pop()
                if len(piece.ids) > remaining_capacity:
                    pending[0].append(piece.part(remaining_capacity))
                elif not pending[0]:
                    pending.popleft()
                window.append(piece.part(0, remaining_capacity))
                remaining_capacity -= len(window[-1].ids)
            closed.append(window)
        return closed


def tokenizer_file(name: str, directory: str | os.PathLike | None = None) -> Path:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | os.PathLike,
    capacity: int = 1024,
    end_id: int = 0,
    max_open: int = 8192,
) -> DataFrame:
    """Tokenize and pack documents into sequences of at most `capacity` tokens, returning one row per document piece.

    `tokenizer_path` is a `tokenizers` JSON file on the submitting machine. `end_id` is appended to every document, so
    a null or empty text yields just that token. Every row is packed, even if its `doc_id` is null or duplicated.

    The columns are `doc_id`, `start` and `length` within the document's `doc_tokens`; `sequence_id` and `offset`;
    the sequence's `padded_length`, which is `capacity` unless its own length is a power of two; and the piece's
    `ids` as little-endian uint32 values. A document is split at multiples of `capacity`, and otherwise only to fill
    open windows when they are flushed, at the end of a task or when more than `max_open` are open.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be at least 1: {capacity}")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    rows = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    # Sort within partitions so that a retried task produces the same sequences.
    rows = rows.sortWithinPartitions("doc_id", "text")
    pack = partial(
        _pack_partition,
        definition=definition,
        capacity=capacity,
        end_id=end_id,
        max_open=max_open,
    )
    return rows.withColumn("task", F.spark_partition_id()).mapInArrow(
        pack, _PIECE_SCHEMA
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence, with `n_tokens`, piece start `offsets` and zero-padded `ids`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id", "padded_length").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_ids = F.rpad(ids, (4 * F.col("padded_length")).cast("int"), F.lit(b"\0"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )


def _pack_partition(
    batches: Iterator[pa.RecordBatch],
    definition: str,
    capacity: int,
    end_id: int,
    max_open: int,
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    packer = SumOfSquaresPacker(capacity)
    tokenizer = None
    next_sequence_id = 0
    for block in text_blocks(batches, _TEXT_BATCH_BYTES):
        if tokenizer is None:
            tokenizer = WordwiseTokenizer(definition)
            next_sequence_id = block["task"][0].as_py() * _SEQUENCES_PER_TASK
        ids, offsets = tokenizer.encode(block["text"])
        tokenized_docs = np.split(
            np.insert(ids, offsets[1:], end_id),
            offsets[1:-1] + np.arange(1, len(block)),
        )
        completed_windows = []
        for doc_id, token_ids in zip(
            block["doc_id"].to_pylist(), tokenized_docs, strict=True
        ):
            document = Piece(doc_id, len(token_ids), 0, token_ids)
            for start in range(0, len(token_ids), capacity):
                completed_windows += packer.place(
                    document.part(start, start + capacity)
                )
            if packer.n_open > max_open:
                *full_windows, last_window = packer.close()
                completed_windows += full_windows + packer.keep(
                    last_window, sum(len(piece.ids) for piece in last_window)
                )
        if completed_windows:
            yield _build_piece_batch(completed_windows, next_sequence_id, capacity)
            next_sequence_id += len(completed_windows)
    if packer.n_open:
        yield _build_piece_batch(packer.close(), next_sequence_id, capacity)


def _build_piece_batch(
    windows: list[list[Piece]], first_sequence_id: int, capacity: int
) -> pa.RecordBatch:
    doc_ids, doc_tokens, starts, ids = zip(
        *(piece for window in windows for piece in window), strict=True
    )
    window_offsets = arrays.lengths_to_offsets([len(window) for window in windows])
    piece_offsets = arrays.lengths_to_offsets([*map(len, ids)])
    window_indices = arrays.offsets_to_row_indices(window_offsets)
    fill_levels = np.diff(piece_offsets[window_offsets])
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "start": pa.array(starts, pa.int64()),
            "length": np.diff(piece_offsets),
            "doc_tokens": pa.array(doc_tokens, pa.int64()),
            "sequence_id": first_sequence_id + window_indices,
            "offset": piece_offsets[:-1]
            - piece_offsets[window_offsets[window_indices]],
            "padded_length": np.where(
                fill_levels & (fill_levels - 1), capacity, fill_levels
            )[window_indices],
            "ids": arrays.pack_bytes(np.concatenate(ids), piece_offsets),
        }
    )
