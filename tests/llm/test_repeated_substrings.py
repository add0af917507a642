import random

import pytest

from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    assert_rows,
    documents,
    replace_random_words,
    make_prose,
)
from tillcast.llm.repeated_substrings import remove_repeated_substrings


def assert_equals_brute_force(spark, rows, window, **settings):
    cleaned = remove_repeated_substrings(documents(spark, rows), window, **settings)
    results = zip(
        rows,
        brute_force.repeated_substrings([text for _, text in rows], window),
        strict=True,
    )
    assert_rows(
        cleaned,
        "doc_id removed_spans kept_bytes",
        [(doc_id, *expected) for (doc_id, _), expected in results],
    )
    return cleaned


@pytest.mark.parametrize(
    "settings",
    [{}, {"shard_bytes": 400, "crowd": 3}, {"shard_bytes": 1, "crowd": 1000}],
)
def test_removes_duplicates_shared_passages_and_periodic_text_regardless_of_sharding(
    spark, settings
):
    passage = make_prose(1, 14)
    original = make_prose(2, 80)
    texts = [
        *(
            f"{make_prose(seed, 12)} {passage} {make_prose(-seed, 9, 'south')}"
            for seed in range(10, 40)
        ),
        *(replace_random_words(original, seed % 3, seed) for seed in range(9)),
        *(
            "z" * 48,
            "y" * 49,
            "ab" * 3000,
            f"{make_prose(3, 20)} and again {make_prose(3, 20)}",
            make_prose(4, 300, "east"),
        ),
    ]
    rows = list(enumerate(texts))
    assert_equals_brute_force(spark, rows + rows[31:33] * 2, 48, **settings)


@pytest.mark.parametrize("window", [1, 13])
def test_random_text_from_small_alphabet_matches_brute_force(spark, window):
    rng = random.Random(window)
    texts = ["".join(rng.choices("a\0", k=rng.randrange(80))) for _ in range(40)]
    assert_equals_brute_force(
        spark, list(enumerate([*texts, "q"])), window, shard_bytes=200, crowd=4
    )


def test_matches_never_span_documents_but_may_split_multibyte_characters(spark):
    shared = "0123456789abcdefghij"
    rows = [
        (1, shared[:10]),
        (2, shared[10:]),
        (3, shared),
        (4, "é" + shared.upper()),
        (5, "©" + shared.upper()),
    ]
    cleaned = remove_repeated_substrings(
        documents(spark, rows, 1).sortWithinPartitions("doc_id"), window=20
    )
    unchanged = [(doc_id, text.encode()) for doc_id, text in rows[:3]]
    assert_rows(cleaned, "doc_id kept_bytes", [*unchanged, (4, b"\xc3"), (5, b"\xc2")])


def test_edge_case_rows_match_brute_force(spark):
    long_text = make_prose(5, 30_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, long_text[65_300:65_900]),
        (None, make_prose(6, 90)),
        (None, make_prose(7, 90)),
    ]
    rows += [
        (30, make_prose(8, 90)),
        (30, make_prose(8, 90)),
        (31, make_prose(6, 90)),
        (31, make_prose(9, 90)),
    ]
    assert_extra_columns_preserved(
        assert_equals_brute_force(spark, rows, 400), replaced="removed_spans kept_bytes"
    )


def test_empty_table_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []
