import random
from collections import Counter
from itertools import accumulate, chain

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    assert_rows,
    documents,
    replace_random_words,
    make_prose,
    table,
)
from tillcast.llm import jaccard_join
from tillcast.llm.components import connected_components
from tillcast.llm.divide_skip import merge_skip
from tillcast.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from tillcast.llm.shingles import SimilarityConfig


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    """Build near-threshold groups of varied length, an edit chain, a large near-duplicate cluster and short texts."""
    rng, corpus = random.Random(3), []
    for size in (6, 12, 40, 110, 129, 135, 150, 170, 600):
        original = make_prose(size, size)
        corpus += [
            replace_random_words(original, rng.randint(0, 1 + size // 40), seed)
            for seed in range(5)
        ]
        corpus += [
            original,
            original.upper(),
            " ".join(original.split()[: int(0.91 * size)]),
        ]
    corpus += accumulate(
        range(12),
        lambda text, seed: replace_random_words(text, 2, seed),
        initial=make_prose(1, 200),
    )
    corpus += [
        replace_random_words(make_prose(2, 140), rng.randint(0, 3), seed)
        for seed in range(90)
    ]
    corpus += [" ".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(40)]
    corpus += [
        f"{make_prose(3, 50)} {make_prose(seed, rng.randint(1, 30))}"
        for seed in range(500, 530)
    ]
    rng.shuffle(corpus)
    return dict(enumerate(corpus, -20))


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.lists(st.sets(st.integers(0, 15)).map(sorted), max_size=8), st.integers(1, 5))
def test_merge_skip_finds_all_values_meeting_count_threshold(posting_lists, threshold):
    actual = merge_skip(
        list(chain(*posting_lists)),
        [0, *accumulate(map(len, posting_lists))],
        threshold,
    )
    assert list(actual) == sorted(
        item for item in Counter(chain(*posting_lists)).items() if item[1] >= threshold
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(150), 150)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, leaf) for leaf in range(200, 260)),
        (5000, 5000),
    ]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)]
    expected = brute_force.min_component_ids(chain(*edges), edges)
    result_df = connected_components(
        table(spark, "a long, b long", [*edges, (None, 7)])
    )
    assert_rows(
        result_df,
        "node component_id",
        [pair for pair in expected.items() if pair[0] != pair[1]],
    )


@pytest.mark.parametrize(
    ("width", "threshold", "slice_documents"),
    [(3, "0.9", 256), (3, "0.9", 8), (5, "0.8", 8)],
)
def test_near_duplicate_groups_match_brute_force(
    spark, texts, width, threshold, slice_documents
):
    result_df = near_duplicate_groups(
        documents(spark, texts.items()),
        SimilarityConfig(width, float(threshold), slice_documents),
    )
    component_ids = brute_force.min_component_ids(
        texts, brute_force.jaccard_links(texts, width, threshold)
    )
    expected = [
        (doc_id, len(brute_force.shingles(text, width)), component_ids[doc_id])
        for doc_id, text in texts.items()
    ]
    assert_rows(result_df, "doc_id n_shingles component_id", expected)


@pytest.mark.parametrize(("width", "threshold"), [(3, "0.9"), (2, "0.5")])
def test_finds_all_similar_pairs_of_distinct_texts(spark, texts, width, threshold):
    pairs_df, members_df = similar_pairs(
        documents(spark, texts.items()), SimilarityConfig(width, float(threshold), 16)
    )
    class_ids = dict(members_df.select("doc_id", "class_id").collect())
    edges = brute_force.jaccard_links(texts, width, threshold)
    assert class_ids == brute_force.min_component_ids(
        texts, (pair for pair, similarity in edges.items() if similarity == 1)
    )
    expected = [
        (*pair, similarity)
        for pair, similarity in edges.items()
        if set(pair) <= set(class_ids.values())
    ]
    assert_rows(pairs_df, "class_id other_id jaccard", expected)


def test_work_is_linear_in_near_duplicate_cluster_size(spark, monkeypatch):
    def map_groups_spy(tiles_df, *args):
        tile_sizes.extend(
            row["count"] for row in tiles_df.groupBy("tile").count().collect()
        )
        return original_map_groups(tiles_df, *args)

    tile_sizes = []
    original_map_groups = jaccard_join.map_groups
    monkeypatch.setattr(jaccard_join, "map_groups", map_groups_spy)
    docs = documents(
        spark, [(doc_id, f"{make_prose(1, 200)} {doc_id}") for doc_id in range(3000)]
    )
    assert_rows(
        near_duplicate_groups(docs).groupBy("component_id").count(),
        "component_id count",
        [(0, 3000)],
    )
    assert (
        sum(tile_sizes) < 1.5 * 3000
        and max(tile_sizes) < 2 * SimilarityConfig().slice_documents
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(30)]
    rows = [
        (1, " ".join(words[:10])),
        (2, " ".join(words[:7])),
        (3, " ".join(words[10:])),
        (4, " ".join(words[17:])),
    ]
    result_df = near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(shingle_words=1, threshold=0.7)
    )
    assert_rows(result_df, "doc_id component_id", [(1, 1), (2, 1), (3, 3), (4, 4)])


def test_keeps_one_row_per_group_with_edge_case_rows(spark):
    long_text = make_prose(1, 200_000)
    short_text = make_prose(2, 50)
    expected = [
        *enumerate(EDGE_CASE_TEXTS),
        (8, None),
        (9, ""),
        (10, long_text),
        (20, short_text),
        (None, short_text),
        (None, short_text),
    ]
    docs = documents(
        spark,
        [
            *expected,
            (11, replace_random_words(long_text, 500, 1)),
            (12, "X"),
            (20, short_text),
            (21, short_text),
            (21, short_text),
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows(deduped_df, "doc_id text", expected)
    assert_extra_columns_preserved(deduped_df)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
