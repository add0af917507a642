import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.texts import EDGE_CASE_TEXTS, assert_rows, documents, make_prose
from tillcast.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
    tokenizer_file,
)
from tillcast.llm.queries import VOCABULARY
from tillcast.llm.tokenizing import WordwiseTokenizer

TEXT_FRAGMENTS = [
    *"aZé中🎁7.,'!<\0 \n\r\t\x1c\x85\xa0 　",
    "  ",
    "\n\n",
    "'s",
    " the",
    "...",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(str(tokenizer_file(VOCABULARY)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=[VOCABULARY, "word_bpe_49k.json"])
def wordwise(request):
    return WordwiseTokenizer(tokenizer_file(request.param).read_text(encoding="utf-8"))


def make_piece(size: int) -> Piece:
    return Piece(0, size, 0, np.zeros(size, "<u4"))


def fill(window: list[Piece]) -> int:
    return sum(len(piece.ids) for piece in window)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_wordwise_encoding_matches_full_text_encoding(wordwise, texts):
    token_ids, offsets = wordwise.encode(pa.array(texts, pa.string()))
    expected = [
        wordwise.tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])] == expected


def test_each_placement_minimises_sum_of_squares():
    def sum_of_squares_after(level: int, size: int) -> int:
        counts = Counter(
            {fill_level: len(windows) for fill_level, windows in packer.windows.items()}
        )
        counts.update({level: -1, level + size: 1})
        return sum(counts[fill_level] ** 2 for fill_level in range(1, 20))

    rng = random.Random(0)
    packer = SumOfSquaresPacker(20)
    for size in rng.choices(range(1, 20), k=1000):
        levels = [
            0,
            *(
                level
                for level, windows in packer.windows.items()
                if windows and level + size <= 20
            ),
        ]
        assert packer.best_level(size) == min(
            levels, key=lambda level: (sum_of_squares_after(level, size), -level)
        )
        assert all(fill(window) == 20 for window in packer.place(make_piece(size)))
    assert (
        packer.n_open == packer.counts.sum() == sum(map(len, packer.windows.values()))
    )


def test_close_leaves_at_most_one_partial_window():
    packer = SumOfSquaresPacker(10)
    assert not any(packer.place(make_piece(6)) for _ in range(7))
    assert [*map(fill, packer.close())] == [10, 10, 10, 10, 2] and packer.n_open == 0


@pytest.mark.parametrize("max_open", [2, 8192])
def test_token_ids_round_trip_through_packed_sequences(spark, encode, max_open):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                make_prose(0, 30_000),
                *(make_prose(seed, seed % 90) for seed in range(300)),
            ]
        )
    )
    packed_df = pack_documents(
        documents(spark, rows),
        tokenizer_file(VOCABULARY),
        100,
        end_id=7,
        max_open=max_open,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    pieces = packed_df.toPandas()
    restored = {doc_id: [] for doc_id, _ in rows}
    for piece in pieces.sort_values("start").itertuples():
        assert piece.start == len(restored[piece.doc_id])
        restored[piece.doc_id] += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert restored == {doc_id: [*encode(text), 7] for doc_id, text in rows}
    assert pieces.doc_tokens.equals(pieces.groupby("doc_id").length.transform("sum"))

    pieces = pieces.sort_values("offset")
    assert pieces.offset.equals(
        pieces.groupby("sequence_id").length.cumsum() - pieces.length
    )
    sequence_lengths = pieces.groupby("sequence_id").length.sum()
    assert sequence_lengths.max() == 100 and (sequence_lengths < 100).sum() <= 3


@pytest.mark.parametrize(("n_rows", "padded_length"), [(4, 4), (3, 1024)])
def test_packs_null_and_duplicate_rows_and_skips_padding_for_power_of_two_lengths(
    spark, n_rows, padded_length
):
    rows = [(None, None), (1, ""), (1, ""), (2, None)][:n_rows]
    packed_df = pack_documents(
        documents(spark, rows, n_partitions=1), tokenizer_file(VOCABULARY)
    )
    expected = [
        (doc_id, offset, 1, padded_length) for offset, (doc_id, _) in enumerate(rows)
    ]
    assert_rows(packed_df, "doc_id offset length padded_length", expected)


def test_handles_empty_input(spark):
    assert (
        pack_documents(documents(spark, []), tokenizer_file(VOCABULARY)).collect() == []
    )
