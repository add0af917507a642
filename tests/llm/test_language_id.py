from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.texts import (
    SYLLABLES,
    assert_extra_columns_preserved,
    assert_rows,
    documents,
    make_prose,
    table,
)
from tillcast.llm.language_id import (
    LANE_BYTES,
    LanguageModel,
    PhraseCounter,
    fit_languages,
    normalise_texts,
)

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on training data with a 100:1 class imbalance and some invalid rows."""
    class_sizes = zip(SYLLABLES, (300, 30, 3), strict=True)
    rows = [
        (language, make_prose(seed, 100, language))
        for language, n_texts in class_sizes
        for seed in range(n_texts)
    ]
    return fit_languages(
        table(
            spark,
            LABELLED_SCHEMA,
            [*rows, *rows[:9], (None, "abc"), ("blank", None), ("digits", "123")],
        )
    )


@settings(max_examples=60, deadline=None, derandomize=True)
@given(
    st.text("abé ", min_size=1),
    st.lists(st.text("abéz ", max_size=40), min_size=1),
    st.integers(1, 60),
)
def test_phrase_counts_match_brute_force(sample, texts, repeats):
    sample, texts = sample.encode(), [(text * repeats).encode() for text in texts]
    [counts], _, offsets = LanguageModel({"only": PhraseCounter(sample)}).phrase_counts(
        pa.array(texts)
    )
    chunked_texts = (
        [text[start : start + LANE_BYTES] for start in range(0, len(text), LANE_BYTES)]
        for text in texts
    )
    expected = [
        [brute_force.count_phrases(chunk, sample) for chunk in chunks]
        for chunks in chunked_texts
    ]
    assert [counts[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_normalises_text_to_lowercase_letters_and_single_spaces():
    assert normalise_texts(pa.array(["Ça  VA,\n\0 très 42x"])).to_pylist() == [
        "ça va très x"
    ]


def test_identifies_language_of_unseen_texts(spark, model):
    expected = [
        (seed, language) for seed, language in enumerate([*SYLLABLES] * 40, 1000)
    ]
    result_df = model.identify(
        documents(
            spark,
            [
                (seed, make_prose(seed, 8, language).upper())
                for seed, language in expected
            ],
        )
    )
    assert list(model.counters) == sorted(SYLLABLES)
    assert_rows(
        result_df.where("score BETWEEN 0.2 AND 1"), "doc_id lang_pred", expected
    )


def test_handles_edge_case_rows_and_scores_long_text_in_full(spark, model):
    long_text = make_prose(1, 20_000) + f" {make_prose(2, 1000, 'south')}" * 700
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 🎁\0"),
        (4, long_text),
        (None, "ращеда"),
        *[(5, "thershing")] * 2,
    ]
    result_df = model.identify(documents(spark, rows))
    assert_extra_columns_preserved(result_df, replaced="score lang_pred")
    assert_rows(
        result_df.where("score = 0"),
        "doc_id lang_pred",
        [(1, "und"), (2, "und"), (3, "und")],
    )
    assert_rows(
        result_df.where("score > 0"),
        "doc_id lang_pred",
        [(4, "south"), (None, "east"), *[(5, "north")] * 2],
    )


def test_drops_non_alphabetic_and_unknown_script_texts_but_keeps_multilingual_texts(
    spark, model
):
    mixed_text = " ".join(make_prose(5, 30, language) for language in SYLLABLES)
    texts = [
        make_prose(1, 30),
        None,
        "404",
        "没有人教过这种语言" * 20,
        mixed_text,
        make_prose(6, 9, "east"),
    ]
    docs = documents(spark, enumerate(texts, 1))
    filtered_df = model.keep_identified(docs)
    assert filtered_df.columns == docs.columns
    assert_rows(filtered_df, "doc_id", [(1,), (5,), (6,)])
    assert_rows(
        model.keep_identified(docs.where("doc_id != 5"), ["east"]), "doc_id", [(6,)]
    )
    assert_extra_columns_preserved(filtered_df)


def test_treats_invalid_utf8_bytes_as_non_letters(spark, model):
    # Synthetic text with deliberately invalid UTF-8 bytes.
    malformed_df = spark.sql(
        "SELECT concat('thershing ', CAST(X'FFC3' AS STRING), ' anble') AS text"
    )
    assert_rows(model.identify(malformed_df), "lang_pred", [("north",)])


def test_breaks_ties_alphabetically(spark):
    tied_model = fit_languages(
        table(spark, LABELLED_SCHEMA, [("b", "same text"), ("a", "same text")])
    )
    assert_rows(
        tied_model.identify(documents(spark, [(1, "same")])),
        "lang_pred score",
        [("a", 0.0)],
    )


def test_model_fitted_on_empty_input_predicts_undetermined_and_keeps_all_rows(spark):
    empty_model = fit_languages(table(spark, LABELLED_SCHEMA, []))
    docs = documents(spark, [(1, "text")])
    assert_rows(empty_model.identify(docs), "lang_pred score", [("und", 0.0)])
    assert (
        empty_model.keep_identified(docs).count() == 1
        and empty_model.identify(docs.limit(0)).collect() == []
    )
