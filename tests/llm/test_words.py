import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tillcast.llm.shingles import compute_shingle_sets
from tillcast.llm.words import NON_ALPHANUMERIC, split_words

TEXT_FRAGMENTS = [
    "a",
    "A",
    "É",
    "é",
    "\0",
    " ",
    "\n",
    "\x1c",
    "\xa0",
    "_",
    "7",
    "🎁",
    "abcdefgh",
    "abcdefghijklmnopq",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=6,
)
hypothesis_settings = settings(max_examples=150, deadline=None, derandomize=True)


@hypothesis_settings
@given(TEXTS)
def test_split_words_matches_regex_without_hash_collisions(texts):
    words = split_words(
        pa.array(["skipped", *texts], pa.string())[1:], NON_ALPHANUMERIC
    )
    decoded = [word.decode() for word in words.as_arrow().to_pylist()]
    words_by_text = [
        decoded[start:end]
        for start, end in zip(words.offsets, words.offsets[1:], strict=False)
    ]
    assert words_by_text == [brute_force.plain_words(text) for text in texts]
    assert (
        len(set(zip(decoded, words.hashes(), strict=True)))
        == len(set(decoded))
        == len(set(words.hashes()))
    )


@hypothesis_settings
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts, width):
    hashes, offsets = compute_shingle_sets(pa.array(texts, pa.string()), width)
    actual = [
        hashes[start:end].tolist()
        for start, end in zip(offsets, offsets[1:], strict=False)
    ]
    expected = [brute_force.shingles(text, width) for text in texts]
    assert [*map(len, actual)] == [*map(len, expected)]
    assert [len({*a} & {*b}) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]
