import pytest
from pyspark import TaskContext

import corpus_pipeline
from tests.llm.texts import assert_rows, replace_random_words, plain, make_prose, table
from tillcast.llm.frames import stage

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, key string"
QUESTION = make_prose(900, 25)
FOOTER = "\n".join(make_prose(seed, 6) for seed in range(800, 830))
CLEAN_DOCS = {
    doc_id: (make_prose(doc_id, 80, language), language)
    for doc_id, language in enumerate(["north", "south"] * 10)
}
CLEAN_DOCS |= {
    30: (f"{make_prose(30, 60)}\n{FOOTER}", "north"),
    31: (f"{make_prose(31, 60)}\n{FOOTER}", None),
}
# Documents that each stage is expected to remove.
BAD_DOCS_BY_STAGE = {
    "language_id": {40: (None, "north"), 41: ("", None), 42: ("12 + 34", "south")},
    "line_dedup": {50: CLEAN_DOCS[30]},
    "jaccard_join": {
        60: CLEAN_DOCS[2],
        61: (replace_random_words(CLEAN_DOCS[4][0], 1, 0), "north"),
    },
    "decontamination": {70: (f"{make_prose(70, 40)} {QUESTION.upper()}!", "north")},
}


def write_corpus(spark, folder, docs: dict[int, tuple]) -> str:
    rows = [
        (doc_id, text, lang, None, len(text or ""), "extra", "extra")
        for doc_id, (text, lang) in docs.items()
    ]
    table(spark, DOCUMENT_SCHEMA, rows + rows[:1]).write.parquet(
        str(folder / "documents.parquet")
    )
    table(spark, "item_id long, text string", [(1, QUESTION)]).write.parquet(
        str(folder / "benchmark.parquet")
    )
    return str(folder)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    bad_docs = {
        doc_id: row
        for stage_docs in BAD_DOCS_BY_STAGE.values()
        for doc_id, row in stage_docs.items()
    }
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), CLEAN_DOCS | bad_docs)


def test_each_stage_removes_expected_documents_despite_task_retries(spark, corpus):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure")

    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    for stage_name, transform in corpus_pipeline.STAGES[:-1]:
        filtered = stage(
            transform(
                spark, docs.mapInArrow(fail_on_first_attempt, docs.schema), corpus
            )
        )
        assert filtered.dtypes == docs.dtypes
        assert_rows(
            docs.join(filtered, "doc_id", "left_anti"),
            "doc_id",
            zip(BAD_DOCS_BY_STAGE[stage_name]),
        )
        docs = filtered
    actual = {row.doc_id: row.text for row in docs.collect()}
    assert (
        docs.count() == len(CLEAN_DOCS)
        and len(actual.pop(31)) < len(CLEAN_DOCS[31][0]) - len(FOOTER) / 2
    )
    assert actual == {
        doc_id: text for doc_id, (text, _) in CLEAN_DOCS.items() if doc_id != 31
    }


def test_pipeline_packs_exactly_the_clean_documents(spark, corpus):
    totals = (
        corpus_pipeline.run(spark, corpus).groupBy("doc_id", "doc_tokens").sum("length")
    )
    assert sorted(
        (doc_id, n_tokens == n_packed)
        for doc_id, n_tokens, n_packed in plain(totals.collect())
    ) == [(doc_id, True) for doc_id in CLEAN_DOCS]


@pytest.mark.parametrize("texts", [{}, {1: ("1 2 3", "north"), 2: (QUESTION, "north")}])
def test_empty_or_fully_filtered_corpus_returns_no_rows(spark, tmp_path, texts):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, texts)).collect() == []
    )
