"""Check the built-in queries on the standard tables against brute-force results or by held-out accuracy."""

import hashlib
import re
import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.llm.brute_force import total_span_length
from tests.llm.texts import assert_rows
from tillcast.llm import frames, queries
from tillcast.llm.packing import tokenizer_file


@pytest.fixture(scope="module")
def read(medium_tables):
    return lambda name: pd.read_parquet(Path(medium_tables, f"{name}.parquet"))


@pytest.fixture(scope="module")
def texts(read) -> dict[int, str]:
    return read("documents").set_index("doc_id").text.to_dict()


def digest(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def in_fold(ids: pd.Series, fold: int, n_folds: int) -> list[bool]:
    return [zlib.crc32(str(doc_id).encode()) % n_folds == fold for doc_id in ids]


def test_repeated_substring_report(spark, medium_tables, texts):
    results = zip(
        texts.items(),
        brute_force.repeated_substrings(list(texts.values()), 400),
        strict=True,
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            total_span_length(spans),
            len(spans),
            digest(kept_bytes),
        )
        for (doc_id, text), (spans, kept_bytes) in results
    ]
    assert_rows(queries.repeated_substring_report(spark, medium_tables), "*", expected)


def test_jaccard_groups(spark, medium_tables, texts):
    component_ids = brute_force.min_component_ids(
        texts, brute_force.jaccard_links(texts, 3, "0.9")
    )
    expected = [
        (doc_id, len(brute_force.shingles(text, 3)), component_ids[doc_id])
        for doc_id, text in texts.items()
    ]
    assert_rows(
        queries.jaccard_groups(spark, medium_tables),
        "doc_id n_shingles component_id",
        expected,
    )


def test_contamination_report(spark, medium_tables, texts, read):
    results = brute_force.contamination(
        list(texts.values()), list(read("benchmark").itertuples(index=False)), 10
    )
    expected = [
        (
            doc_id,
            n_words,
            total_span_length(spans),
            len(item_ids),
            digest(",".join(item_ids).encode()),
            bool(spans),
        )
        for doc_id, (n_words, spans, item_ids) in zip(texts, results, strict=True)
    ]
    actual = queries.contamination_report(spark, medium_tables)
    assert_rows(
        actual, "doc_id n_words n_hit n_items items_sha256 contaminated", expected
    )


def test_embedding_groups(spark, medium_tables, read):
    embeddings = read("embeddings")
    adjacency = brute_force.cosine_links(
        np.stack(embeddings.embedding), embeddings.label.to_numpy(), 0.93
    )
    expected = zip(
        embeddings.vec_id.tolist(), adjacency.sum(axis=1).tolist(), strict=True
    )
    assert_rows(
        queries.embedding_groups(spark, medium_tables), "vec_id n_links", expected
    )


def test_quality_scores(spark, medium_tables, read, texts):
    scored = queries.quality_scores(spark, medium_tables).toPandas()
    assert len(scored) == len(texts) and scored.held_out.tolist() == in_fold(
        scored.doc_id, 0, 5
    )
    held_out = scored[scored.held_out].merge(read("labels"))
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9


def test_predicted_languages(spark, medium_tables, read):
    predictions = (
        queries.predicted_languages(spark, medium_tables)
        .toPandas()
        .merge(read("documents"), how="right")
    )
    assert (
        predictions.held_out.tolist() == in_fold(predictions.doc_id, 2, 4)
        and predictions.score.between(0, 1).all()
    )
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.99


def test_packed_pieces(spark, medium_tables, texts):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(queries.VOCABULARY)))
    token_ids = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for doc_id, text in texts.items()
    }
    pieces = queries.packed_pieces(spark, medium_tables).toPandas()
    assert all(
        zlib.crc32(token_ids[row.doc_id][row.start :][: row.length]) == row.ids_crc32
        for row in pieces.itertuples()
    )
    assert (
        pieces.length.sum()
        == sum(map(len, token_ids.values()))
        > 0.99 * 1024 * pieces.sequence_id.nunique()
    )


def test_pseudonymised_documents(spark, medium_tables, texts, configure):
    with pytest.warns(UserWarning, match="anyone can reverse"):
        without_secret = dict(
            queries.pseudonymised_documents(spark, medium_tables)
            .select("doc_id", "text")
            .collect()
        )
    configure({queries.SECRET_SETTING: "made up for the test"})
    with_secret = dict(
        queries.pseudonymised_documents(spark, medium_tables)
        .select("doc_id", "text")
        .collect()
    )
    assert with_secret != without_secret
    for doc_id, text in texts.items():
        pii_values = re.findall(r"\S+@\S+|\+1 \(\d+\) [\d-]+|\d+\.\d+\.\d+\.\d+", text)
        assert not any(value in with_secret[doc_id] for value in pii_values)
        assert len(with_secret[doc_id]) == len(text) and (
            with_secret[doc_id] == text or re.search(r"\d", text)
        )


@pytest.fixture
def staged_plans(monkeypatch, capsys):
    """Return a function that collects the query plans of all tables staged so far and of a final result."""
    materialize = frames.materialize
    monkeypatch.setattr(
        frames, "materialize", lambda df: df.explain() or materialize(df)
    )
    return lambda result: result.explain() or capsys.readouterr().out


def test_deduplicated_lines_use_no_python_udfs(
    spark, medium_tables, texts, staged_plans
):
    result = queries.deduplicated_lines(spark, medium_tables)
    assert not re.findall(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", staged_plans(result)
    )
    cleaned = dict(result.select("doc_id", "text").collect())
    first_id_by_text = {}
    for doc_id, text in sorted(texts.items()):
        if "\n" in text and first_id_by_text.setdefault(text, doc_id) != doc_id:
            assert cleaned[doc_id] == ""
    before, after = (
        {line for text in corpus.values() for line in text.split("\n") if line}
        for corpus in (texts, cleaned)
    )
    assert after == before


def test_document_licenses_use_no_python_udfs(
    spark, medium_tables, texts, staged_plans
):
    result = queries.document_licenses(spark, medium_tables)
    assert not re.findall(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", staged_plans(result)
    )
    markers = {
        "Apache-2.0": "Apache Lic",
        "CC-BY-NC-4.0": "BY-NC",
        "GPL-3.0": "GNU Gen",
    }
    markers |= {"LicenseRef-All-Rights-Reserved": "All rights", "MIT": "MIT Lic"}
    expected = [
        (doc_id, [name for name, marker in markers.items() if marker in text])
        for doc_id, text in texts.items()
    ]
    assert_rows(result, "doc_id licenses", expected)
