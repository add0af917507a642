import os
import random
import re

import pytest

from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    assert_rows,
    documents,
    plain,
    make_prose,
    table,
)
from tillcast.llm import frames
from tillcast.llm.decontamination import (
    DecontaminationSettings,
    find_contamination,
    longest_matches,
    remove_contaminated,
)

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION = " ".join(f"q{i}" for i in range(30))


def assert_equals_brute_force(spark, rows, items, settings):
    result_df = find_contamination(
        documents(spark, rows), table(spark, BENCHMARK_SCHEMA, items), settings
    )
    reference = brute_force.contamination(
        [text for _, text in rows], items, settings.window_words
    )
    expected = [
        (row[0], *ref, brute_force.total_span_length(ref[1]))
        for row, ref in zip(rows, reference, strict=True)
    ]
    assert_rows(result_df, "doc_id n_words hit_spans item_ids n_hit", expected)
    return result_df


def make_random_documents(
    seed: int, n_texts: int, max_words: int
) -> list[tuple[int, str]]:
    rng = random.Random(seed)
    return [
        (i, " ".join(rng.choices(["a", "B,", "c"], k=rng.randint(3, max_words))))
        for i in range(n_texts)
    ]


@pytest.mark.parametrize(
    "screening",
    [
        DecontaminationSettings(5),
        DecontaminationSettings(5, shard_bytes=150, portion_bytes=100),
    ],
)
def test_overlapping_windows_match_brute_force_across_shard_and_batch_sizes(
    spark, screening
):
    assert_equals_brute_force(
        spark,
        make_random_documents(1, 60, 50),
        make_random_documents(2, 12, 9),
        screening,
    )


@pytest.mark.parametrize("screen", [find_contamination, longest_matches])
def test_each_job_processes_at_most_one_batch(spark, monkeypatch, capsys, screen):
    rows = [
        *make_random_documents(1, 8, 30),
        *make_random_documents(1, 2, 30),
        (None, "a b c a b c"),
        (0, "unseen"),
        (9, None),
    ]
    docs = table(spark, "doc_id long, text string", rows)
    benchmark = table(spark, BENCHMARK_SCHEMA, make_random_documents(2, 12, 9))
    original_materialize = frames.materialize
    udf_counts = []

    def record_udf_count(df):
        df.explain()
        udf_counts.append(
            len(re.findall("ArrowEvalPython|MapInArrow", capsys.readouterr().out))
        )
        return df

    monkeypatch.setattr(
        frames, "materialize", lambda df: original_materialize(record_udf_count(df))
    )
    batched_df = record_udf_count(
        screen(docs, benchmark, DecontaminationSettings(5, portion_bytes=70))
    )
    assert max(udf_counts) == 1 and sum(udf_counts) > 2
    columns = (
        "doc_id n_words hit_spans item_ids"
        if screen is find_contamination
        else "item_id item_word length"
    )
    assert_rows(
        batched_df,
        columns,
        plain(
            screen(docs, benchmark, DecontaminationSettings(5))
            .select(*columns.split())
            .collect()
        ),
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    words = QUESTION.split()
    items = [
        (10, QUESTION),
        (10, QUESTION),
        (9, " ".join(words[5:20])),
        (2, "Été short!"),
        (None, "no id"),
    ]
    items += [(3, None), (4, "?!"), (5, "la " * 15)]
    texts = [
        " ".join(words[:9]),
        " ".join(words[9:18]),
        "--".join(words[4:16]).upper(),
        "Été, SHORT",
        "été short",
    ]
    texts += [
        "no id",
        f"{make_prose(1, 200_000)} {QUESTION}",
        "la " * 5000,
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (None, QUESTION), (2, QUESTION), (2, QUESTION)]
    assert_extra_columns_preserved(
        assert_equals_brute_force(spark, rows, items, DecontaminationSettings()),
        replaced="n_words n_hit item_ids",
    )


def test_reports_longest_match_and_removes_contaminated_documents(spark):
    words = QUESTION.split()
    benchmark = table(spark, BENCHMARK_SCHEMA, [(7, QUESTION)])
    docs = documents(
        spark,
        [
            (1, " ".join([*words[:10], "and", *words[12:27]])),
            (2, " ".join(words[:9])),
            (3, None),
        ],
    )
    expected = [(1, (15, 11, "7", 12)), (2, None), (3, None)]
    assert_rows(find_contamination(docs, benchmark), "doc_id longest_match", expected)
    clean_df = remove_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert_rows(clean_df, "doc_id", [(2,), (3,)])
    assert_extra_columns_preserved(clean_df)


def test_finds_longest_match_for_each_benchmark_suffix_across_shards(spark):
    rows = make_random_documents(3, 30, 40)
    items = [*make_random_documents(4, 5, 14), (99, "a unseen")]
    matches = longest_matches(
        documents(spark, rows),
        table(spark, BENCHMARK_SCHEMA, items),
        DecontaminationSettings(shard_bytes=150),
    ).collect()
    words_by_doc, words_by_item = (
        {key: brute_force.plain_words(text) for key, text in dataset}
        for dataset in (rows, items)
    )
    doc_suffixes = [
        words[start:] for words in words_by_doc.values() for start in range(len(words))
    ]
    assert len(matches) == sum(map(len, words_by_item.values())) - 1
    for item_id, item_offset, length, doc_id, doc_offset in matches:
        item_suffix = words_by_item[int(item_id)][item_offset:]
        assert length == max(
            len(os.path.commonprefix([item_suffix, suffix])) for suffix in doc_suffixes
        )
        assert (
            words_by_doc[doc_id][doc_offset : doc_offset + length]
            == item_suffix[:length]
        )


def test_handles_empty_inputs(spark):
    assert_equals_brute_force(spark, [(1, QUESTION)], [], DecontaminationSettings())
    assert_equals_brute_force(spark, [], [(1, QUESTION)], DecontaminationSettings())
