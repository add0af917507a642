"""Licence detection by the Dice coefficient of word bigrams, using only Spark's built-in functions.

A licence may be a whole file, a paragraph or one line, so each of these *passages* is compared with the templates.
It may also be embedded in other text, so each template is also compared with sliding *windows* of the same word count.
Both sides are normalised the same way: lower case, "licence" spelled "license", and letters and digits only.

The threshold implies a minimum overlap, which allows two filters with no false negatives. The length filter compares a
passage only with templates of similar size. The prefix filter relies on a match missing at most k of a template's
bigrams, so it must contain one of any k + 1 of them, the template's *keywords*. Most text contains no keyword and is
never tokenized. Windows are generated only around keywords.
"""

import math
from collections.abc import Sequence
from itertools import groupby, pairwise
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillcast.functions.columns import compute_once, let
from tillcast.llm.frames import document_key, stage
from tillcast.llm.license_templates import TEMPLATES
from tillcast.sources.results import create_result_dataframe

# Statements like "Copyright (c) 2020 Some Holder." vary between files and are not part of the licence terms.
_COPYRIGHT_STATEMENT = r"(?:copyright|©)(?: |\(c\)|©)*+[0-9]{4}[^.\n]*+"
_WORD = r"[\p{L}\p{N}]+"
_BETWEEN_WORDS = r"[^\p{L}\p{N}]++"
_MAX_TEMPLATE_CHARACTERS = 1 << 20
_MAX_KEYWORD_CHARACTERS = 64
_EPSILON = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Return each row's `doc_id`, best matching `license`, its `dice` score, and all matched `licenses`, sorted.

    `templates` are (licence name, text) pairs, each text having at least two words. A passage is assigned the licence
    of its best template scoring at least `min_dice`, with ties broken by name. The same applies to a window, unless it
    overlaps one that scores higher, or scores the same and is longer. If nothing matches, as with null or empty text,
    `license` is null, `dice` is 0 and `licenses` is empty. Ids may be null or duplicated.
    """
    if not 0 < min_dice <= 1:
        raise ValueError(f"min_dice must be above 0 and at most 1: {min_dice}")
    if (
        sum(len(template_text) for _, template_text in templates)
        > _MAX_TEMPLATE_CHARACTERS
    ):
        raise ValueError(
            f"templates go to every task, so they may have {_MAX_TEMPLATE_CHARACTERS} characters at most"
        )
    # Dice >= t requires the overlap, and therefore each set's size, to be at least t / (2 - t) of the other's size.
    min_overlap_ratio = min_dice / (2 - min_dice) - _EPSILON
    text = F.col("text")
    templates_df = create_result_dataframe(
        docs.sparkSession, templates, "license string, text string"
    )
    template_rows = templates_df.select(
        "license",
        _bigram_sequence(text).alias("hashes"),
        _extract_words(text).alias("words"),
    ).collect()
    vocabulary = sorted(
        {bigram for template in template_rows for bigram in template.hashes}
    )
    prefilter_regex = _build_prefilter_regex(
        [template.words for template in template_rows], min_overlap_ratio
    )
    templates_df = templates_df.select("license", _bigrams(text).alias("template"))

    texts = docs.select(document_key().alias("key"), "text")
    candidate_docs = stage(texts.where(_normalise_text(text).rlike(prefilter_regex)))
    passages = (
        candidate_docs.select("key", F.explode(_split_passages(text)).alias("passage"))
        .where(_normalise_text(F.col("passage")).rlike(prefilter_regex))
        .select("key", compute_once(_bigrams(F.col("passage"))).alias("bigrams"))
        .select(
            "key",
            F.size("bigrams").alias("size"),
            compute_once(
                F.filter("bigrams", lambda bigram: bigram.isin(vocabulary))
            ).alias("familiar"),
        )
    )
    template_size = F.size("template")
    buckets = F.sequence(
        _size_bucket(template_size * min_overlap_ratio),
        _size_bucket(template_size / min_overlap_ratio),
    )
    candidate_pairs = (
        passages.where(
            (F.col("size") > 0)
            & (F.size("familiar") >= min_overlap_ratio * F.col("size"))
        )
        .withColumn("band", _size_bucket(F.col("size")))
        .join(F.broadcast(templates_df.withColumn("band", F.explode(buckets))), "band")
        .where(
            F.least(F.size("familiar"), template_size)
            >= min_overlap_ratio * F.greatest("size", template_size)
        )
    )
    dice = (
        2
        * F.size(F.array_intersect("familiar", "template"))
        / (F.col("size") + template_size)
    )
    matches = (
        candidate_pairs.select(
            "key", "size", "familiar", "license", compute_once(dice).alias("dice")
        )
        .where(F.col("dice") >= min_dice - _EPSILON)
        .groupBy("key", "size", "familiar")
        .agg(
            F.min(F.struct((-F.col("dice")).alias("rank"), "license", "dice")).alias(
                "match"
            )
        )
        .select("key", "match")
        .union(
            _window_matches(candidate_docs, template_rows, min_dice, min_overlap_ratio)
        )
        .groupBy("key")
        .agg(
            F.min("match").alias("best"),
            F.sort_array(F.collect_set("match.license")).alias("licenses"),
        )
    )
    return texts.join(matches, "key", "left").select(
        "key.doc_id",
        "best.license",
        F.coalesce("best.dice", F.lit(0.0)).alias("dice"),
        F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
    )


def _window_matches(
    texts: DataFrame,
    templates: Sequence[Row],
    min_dice: float,
    min_overlap_ratio: float,
) -> DataFrame:
    """Return `key` and `match` for each window that scores at least `min_dice` and overlaps no better match."""
    rows, all_keywords = [], set()
    for template_id, (name, hashes, words) in enumerate(templates):
        hash_by_bigram = dict(zip(map(" ".join, pairwise(words)), hashes, strict=True))
        keywords = [
            hash_by_bigram[keyword]
            for keyword in _select_prefilter_keywords(words, min_overlap_ratio)
        ]
        rows.append((template_id, name, sorted(set(hashes)), keywords, len(hashes)))
        all_keywords.update(keywords)
    schema = "number int, license string, template array<bigint>, clues array<bigint>, width int"
    templates_df = create_result_dataframe(texts.sparkSession, rows, schema)
    vocabulary = sorted(
        {bigram for template in templates for bigram in template.hashes}
    )
    max_width = max([1, *(len(template.hashes) for template in templates)])
    bigrams = F.col("bigrams")
    width = F.col("width")
    template_size = F.size("template")

    # Overlapping segments keep row size bounded. Each fully contains every window that starts in its first half.
    def split_into_segments(doc_bigrams: Column) -> Column:
        def build_segment(offset: Column) -> Column:
            return F.struct(
                offset.alias("offset"),
                F.slice(doc_bigrams, offset + 1, 2 * max_width).alias("bigrams"),
            )

        return F.transform(
            F.sequence(F.lit(0), F.size(doc_bigrams), F.lit(max_width)), build_segment
        )

    known_bigrams = F.array_distinct(
        F.filter(bigrams, lambda bigram: bigram.isin(vocabulary))
    )
    candidate_pairs = (
        texts.select(
            "key", F.inline(let(_bigram_sequence(F.col("text")), split_into_segments))
        )
        .withColumn("familiar", compute_once(known_bigrams))
        .withColumn(
            "clue",
            F.explode(
                F.filter("familiar", lambda bigram: bigram.isin(sorted(all_keywords)))
            ),
        )
        .join(F.broadcast(templates_df.withColumn("clue", F.explode("clues"))), "clue")
        # The join emits a segment-template pair once per shared keyword. Deduplicate by keeping the smallest hash.
        .where(F.col("clue") == F.array_min(F.array_intersect("familiar", "clues")))
        .where(
            F.size(F.array_intersect("familiar", "template"))
            >= min_overlap_ratio * template_size
        )
    )

    def get_window_starts(bigram: Column, index: Column) -> Column:
        first = F.greatest(index - width + 1, F.lit(0))
        last = F.least(index, F.size(bigrams) - width)
        return F.when(
            F.array_contains("clues", bigram) & (first <= last), F.sequence(first, last)
        )

    def score_window(start: Column) -> Column:
        window = F.array_distinct(F.slice(bigrams, start + 1, width))
        dice = let(
            window,
            lambda x: 2
            * F.size(F.array_intersect(x, "template"))
            / (F.size(x) + template_size),
        )
        return F.struct((F.col("offset") + start).alias("start"), dice.alias("dice"))

    starts = F.array_distinct(
        F.flatten(
            F.filter(F.transform(bigrams, get_window_starts), lambda x: x.isNotNull())
        )
    )
    starts = F.filter(starts, lambda start: start < max_width)
    windows = candidate_pairs.select(
        "key", "license", "width", F.inline(F.transform(starts, score_window))
    )
    return _suppress_overlapping_windows(
        windows.where(F.col("dice") >= min_dice - _EPSILON), max_width
    )


def _suppress_overlapping_windows(windows: DataFrame, max_width: int) -> DataFrame:
    """Drop windows that overlap a better match, since a window shifted by one word can match a related licence."""
    start = F.col("start")
    width = F.col("width")
    rank = (-F.col("dice")).alias("rank")
    window = F.struct(
        rank,
        (-width).alias("brevity"),
        "license",
        "dice",
        "start",
        (start + width).alias("end"),
    )
    segment_index = F.floor(start / max_width)

    def is_local_best(current: Column) -> Column:
        def suppresses_current(other: Column) -> Column:
            return (
                (other["start"] < current["end"])
                & (current["start"] < other["end"])
                & (other < current)
            )

        return (F.floor(current["start"] / max_width) == F.col("stretch")) & ~F.exists(
            "nearby", suppresses_current
        )

    return (
        windows.withColumn(
            "stretch", F.explode(F.sequence(segment_index - 1, segment_index + 1))
        )
        .groupBy("key", "stretch")
        .agg(F.collect_set(window).alias("nearby"))
        .select("key", F.inline(F.filter("nearby", is_local_best)))
        .select("key", F.struct("rank", "license", "dice").alias("match"))
    )


def _split_passages(text: Column) -> Column:
    return F.array_distinct(
        F.concat(
            F.array(text), F.split(text, r"\n[^\p{L}\p{N}\n]*+\n"), F.split(text, "\n")
        )
    )


def _normalise_text(text: Column) -> Column:
    return F.regexp_replace(
        F.replace(F.lower(text), F.lit("licenc"), F.lit("licens")),
        _COPYRIGHT_STATEMENT,
        " ",
    )


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(_normalise_text(text), F.lit(_WORD), 0)


def _bigrams(text: Column) -> Column:
    return F.array_distinct(_bigram_sequence(text))


def _bigram_sequence(text: Column) -> Column:
    """Return the hash of each word bigram in the normalised text, in order."""

    def hash_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
        return F.transform(
            next_words,
            lambda next_word, index: F.xxhash64(F.get(words, index), next_word),
        )

    return let(_extract_words(text), hash_bigrams)


def _select_prefilter_keywords(
    words: Sequence[str], min_overlap_ratio: float
) -> list[str]:
    """Select template bigrams such that any text reaching `min_overlap_ratio` contains at least one of them.

    The longest bigrams are chosen because they tend to be the rarest.
    """
    bigrams = sorted(
        {" ".join(pair) for pair in pairwise(words)},
        key=lambda bigram: (-len(bigram), bigram),
    )
    max_missing = len(bigrams) - math.ceil(min_overlap_ratio * len(bigrams))
    return bigrams[: max_missing + 1]


def _build_prefilter_regex(
    templates: Sequence[Sequence[str]], min_overlap_ratio: float
) -> str:
    """Build a regex that matches any normalised text containing a template keyword."""
    keywords = {
        keyword[:_MAX_KEYWORD_CHARACTERS]
        for words in templates
        for keyword in _select_prefilter_keywords(words, min_overlap_ratio)
    }
    return f"(?<![a-z]){_build_trie_regex(sorted(keywords))}"


def _build_trie_regex(keywords: Sequence[str]) -> str:
    """Build a trie-structured regex from sorted keywords, so that matching stays fast as keywords are added."""
    if "" in keywords:
        return ""
    branches = [
        first_char.replace(" ", _BETWEEN_WORDS)
        + _build_trie_regex([keyword[1:] for keyword in group])
        for first_char, group in groupby(keywords, itemgetter(0))
    ]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"


def _size_bucket(size: Column) -> Column:
    """Bucket sizes on a log scale (a factor of about 1.2 per bucket), turning the length filter into an equi-join."""
    return F.floor(4 * F.log2(size))
