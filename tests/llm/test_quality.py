import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    assert_rows,
    documents,
    make_prose,
    table,
)
from tillcast.llm.quality import QualitySettings, SubwordFeatures, fit_quality
from tillcast.llm.sampling import SampleBounds, bounded_sample, sampling_columns

FAST_SETTINGS = QualitySettings(n_steps=4000)
LABEL_SCHEMA = "doc_id long, quality int"


def make_labelled_document(doc_id: int) -> tuple[str, int]:
    """Return clean prose with label 1, or the same prose corrupted in one of four ways with label 0."""
    words = make_prose(doc_id, 40 + doc_id % 50, ("north", "south")[doc_id % 2]).split()
    corrupted = [
        " | ".join(words),
        "!! ".join(words).upper(),
        "$$$ ".join(words),
        " ".join(words[:1] * len(words)),
    ]
    return (
        (corrupted[doc_id % 11], 0)
        if doc_id % 11 < len(corrupted)
        else (" ".join(words), 1)
    )


@pytest.fixture(scope="module")
def docs(spark):
    return documents(
        spark, ((doc_id, make_labelled_document(doc_id)[0]) for doc_id in range(500))
    )


@pytest.fixture(scope="module")
def labels(spark):
    valid_labels = [
        (doc_id, make_labelled_document(doc_id)[1]) for doc_id in range(300)
    ]
    return table(
        spark,
        LABEL_SCHEMA,
        [
            *valid_labels,
            *valid_labels[:50],
            (None, 1),
            (400, None),
            (401, 7),
            (9999, 0),
        ],
    )


@pytest.fixture(scope="module")
def model(docs, labels):
    return fit_quality(docs, labels, FAST_SETTINGS)


def test_held_out_documents_are_classified_correctly(model, docs):
    scores = (
        model.score(docs.where("doc_id >= 300")).select("doc_id", "score").collect()
    )
    assert (
        np.mean(
            [
                (score >= 0.5) == make_labelled_document(doc_id)[1]
                for doc_id, score in scores
            ]
        )
        >= 0.99
    )


def test_fit_is_independent_of_ids_and_partitioning(model, docs, labels):
    rekeyed = (
        df.withColumn("doc_id", -F.col("doc_id")).repartition(5)
        for df in (docs, labels)
    )
    assert np.array_equal(
        fit_quality(*rekeyed, FAST_SETTINGS).embeddings, model.embeddings
    )


def test_features_include_word_bigram_and_character_ngrams():
    indices, weights = SubwordFeatures(pa.array(["añob"]), FAST_SETTINGS).bag(0)
    assert len(indices) == len(
        [
            " añ",
            "año",
            "ñob",
            "ob ",
            " año",
            "añob",
            "ñob ",
            "word",
            "pair",
            "end of text",
        ]
    )
    assert weights.sum() == pytest.approx(1)


def test_edge_case_scores_match_softmax_of_mean_embedding(spark, model):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "a a a b", make_prose(1, 200_000) + " ###" * 90_000]
        ),
        (None, "x"),
        (5, "x"),
    ]
    scored = model.score(documents(spark, rows))
    assert_extra_columns_preserved(scored, replaced="score")
    assert len(actual := scored.select("text", "score").collect()) == len(rows)
    for text, score in actual:
        indices, weights = SubwordFeatures(
            pa.array([text], pa.string()), FAST_SETTINGS
        ).bag(0)
        logits = (model.output @ (weights @ model.embeddings[indices])).astype(float)
        assert score == pytest.approx(
            np.exp(logits[1] - np.logaddexp(*logits)), abs=1e-4
        )


def test_all_scores_are_one_half_without_training_examples(spark, docs):
    untrained_model = fit_quality(docs, table(spark, LABEL_SCHEMA, []))
    assert_rows(
        untrained_model.score(docs).select("score").distinct(), "score", [(0.5,)]
    )
    assert untrained_model.score(documents(spark, [])).collect() == []


def test_sample_stays_within_bounds(spark):
    docs = documents(
        spark, [*((doc_id, f"{doc_id:010}") for doc_id in range(100)), (100, "x" * 500)]
    )
    candidates = docs.select((F.col("doc_id") % 2).alias("label"), *sampling_columns())

    def sample(*bounds):
        return bounded_sample(docs, candidates, F.col("label"), SampleBounds(*bounds))

    assert sorted(sample(2, 3, 400)["label"].to_pylist()) == [0, 0, 0, 1, 1, 1]
    assert sum(map(len, sample(2, 1000, 50)["text"].to_pylist())) == 100
    with pytest.raises(ValueError, match="more than 1 classes"):
        sample(1, 3, 400)
