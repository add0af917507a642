import re
import textwrap
from itertools import combinations, pairwise

import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_rows,
    documents,
    replace_random_words,
    make_prose,
)
from tillcast.llm.license_templates import TEMPLATES
from tillcast.llm.licenses import scan_licenses

MIT_TEXT = max((text for name, text in TEMPLATES if name == "MIT"), key=len)


def bigrams(text: str) -> list[tuple[str, str]]:
    return list(pairwise(re.findall(r"[^\W_]+", text.lower())))


def dice(line: str, template: str) -> float:
    """Return the maximum bigram Dice coefficient over the full line and its template-length sliding windows."""
    line_grams = bigrams(line)
    template_grams = bigrams(template)
    windows = (
        line_grams[i : i + len(template_grams)]
        for i in range(len(line_grams) - len(template_grams) + 1)
    )
    right = set(template_grams)
    return max(
        2 * len(left & right) / (len(left) + len(right))
        for left in map(set, [line_grams, *windows])
    )


def test_each_template_matches_its_own_license(spark):
    rows = [
        (i, f"{make_prose(i, 30)}\n{text}\n{make_prose(-i, 9)}")
        for i, (_, text) in enumerate(TEMPLATES)
    ]
    expected = [(i, name, 1.0) for i, (name, _) in enumerate(TEMPLATES)]
    assert_rows(scan_licenses(documents(spark, rows)), "doc_id license dice", expected)


def test_detects_embedded_licenses_without_reporting_similar_licenses(spark):
    cases = [("This project is released under the MIT License.", ["MIT"])]
    cases += [
        (
            "Code is licensed under the ISC License, art is released under CC BY 4.0 too.",
            ["CC-BY-4.0", "ISC"],
        )
    ]
    cases += [
        (f"{make_prose(offset, offset)} released under the MIT License", ["MIT"])
        for offset in range(195, 235)
    ]
    for seed, (name, text) in enumerate(TEMPLATES):
        line = f"{make_prose(seed, 200 + 3 * seed)} {text} {make_prose(-seed, 200)}"
        cases += [
            (line, [name]),
            (textwrap.fill(line, 300 if len(text) < 300 else 72), [name]),
        ]
    result_df = scan_licenses(documents(spark, enumerate(text for text, _ in cases)))
    assert_rows(
        result_df,
        "doc_id dice licenses",
        [(i, 1.0, names) for i, (_, names) in enumerate(cases)],
    )


@pytest.mark.parametrize("min_dice", [0.5, 0.8])
def test_length_filter_has_no_false_negatives(spark, min_dice):
    texts = []
    for seed, (_, text) in enumerate(TEMPLATES):
        words = text.split()
        texts += [
            replace_random_words(text, 1 + len(words) // 12, seed),
            f"{text} {make_prose(seed, len(words) * (seed % 5) // 2)}",
        ]
        texts += [" ".join(words[: 2 + len(words) * (seed % 4) // 4])]
    best = [
        min((-dice(text, template), name) for name, template in TEMPLATES)
        for text in texts
    ]
    expected = [
        (i, name, -neg_dice) if -neg_dice >= min_dice else (i, None, 0.0)
        for i, (neg_dice, name) in enumerate(best)
    ]
    assert_rows(
        scan_licenses(documents(spark, enumerate(texts)), min_dice=min_dice),
        "doc_id license dice",
        expected,
    )


def test_matches_partial_template_even_without_its_longest_words(spark):
    words = (
        "notwithstanding aforementioned indemnification you may do as we go on".split()
    )
    template = " ".join(words)
    texts = [
        " ".join(words[start:end])
        for start, end in combinations(range(len(words) + 1), 2)
    ]
    expected = [
        (i, "own" if dice(text, template) >= 0.8 else None)
        for i, text in enumerate(texts)
    ]
    assert expected[texts.index("you may do as we go on")][1] == "own"
    assert_rows(
        scan_licenses(documents(spark, enumerate(texts)), [("own", template)]),
        "doc_id license",
        expected,
    )


def test_matches_words_regardless_of_separator_or_script(spark):
    templates = [
        ("short", "share alike"),
        ("cyrillic", "Все права защищены"),
        ("long", f"{'x' * 5000} terms"),
    ]
    rows = [
        (1, "__Share__ \t*alike*"),
        (2, "share\nalike"),
        (3, "share © 2020 Made-Up Holder. alike"),
        (4, "ВСЕ ПРАВА — ЗАЩИЩЕНЫ"),
        (5, f"{'x' * 5000} terms"),
        (6, "timeshare alike"),
    ]
    expected = ["short", "short", "short", "cyrillic", "long", None]
    assert_rows(
        scan_licenses(documents(spark, rows), templates),
        "doc_id license",
        enumerate(expected, 1),
    )


def test_ignores_formatting_case_spelling_variants_and_copyright_holders(spark):
    wrapped = "\r\n".join(f" * {line}" for line in textwrap.wrap(MIT_TEXT.upper(), 60))
    rows = [
        (1, f"{make_prose(1, 400)}\n *\n{wrapped}\n\n{make_prose(2, 400)}"),
        (2, "MIT License\n\n" + MIT_TEXT.replace(". ", ".\n\n")),
        (3, "Copyright (c) 2019-2021 Made-Up Holder. All rights reserved."),
        (4, "released under the mit LICENCE\nsome words\nLicensed under CC BY-NC 4.0."),
        (5, "She lost her license to drive, and her rights were reserved for later."),
    ]
    expected = [
        ["MIT"],
        ["MIT"],
        ["LicenseRef-All-Rights-Reserved"],
        ["CC-BY-NC-4.0", "MIT"],
        [],
    ]
    assert_rows(
        scan_licenses(documents(spark, rows)), "doc_id licenses", enumerate(expected, 1)
    )


def test_handles_edge_case_rows_and_ties(spark):
    templates = [
        ("second", "use it freely"),
        ("first", "Use it, freely!"),
        ("too short", "freely"),
    ]
    matched = [
        (None, "use it freely"),
        *[(20, "use it freely")] * 2,
        (21, make_prose(1, 100_000) + "\nuse it freely"),
    ]
    unmatched = [*enumerate(EDGE_CASE_TEXTS), (20, "freely"), (None, None)]
    expected = [(doc_id, "first", 1.0, ["first"]) for doc_id, _ in matched]
    expected += [(doc_id, None, 0.0, []) for doc_id, _ in unmatched]
    assert_rows(
        scan_licenses(documents(spark, matched + unmatched), templates),
        "doc_id license dice licenses",
        expected,
    )


def test_handles_empty_input(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
