"""Replace PII (personal numbers, dates and addresses) with format-preserving pseudonyms.

Each value is validated, then mapped to a valid value of the same format by a keyed permutation. The mapping is
consistent across documents and collision-free, without building or shuffling a lookup table.
Anyone with the secret can reverse it, so this is pseudonymisation rather than anonymisation.
"""

import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillcast.llm import arrays
from tillcast.llm.batches import annotate_texts
from tillcast.llm.feistel import Feistel
from tillcast.llm.personal_formats import FORMATS

_ANY_FORMAT = "|".join(
    f"(?P<{kind}>{pii_format.pattern})" for kind, pii_format in FORMATS.items()
)
_PII_PATTERN = re.compile(
    rf"(?<!\w)(?<!\d\.)(?:{_ANY_FORMAT})(?:(?=T\d\d:)|(?!\w|\.\d))", re.ASCII
)
# Prefiltering by line is safe: no format spans lines, and each contains a digit or an at sign.
_PREFILTER_PATTERN = re.compile("[0-9@]")
_PSEUDONYM_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


def pseudonymise(docs: DataFrame, secret: bytes) -> DataFrame:
    """Replace PII in `text` and add a `pseudonyms` column with the `kind` and character span of each replacement.

    Supports payment cards (Luhn check), IBANs (mod 97), US social security numbers, phone numbers, IPv4 addresses,
    dates from 1900 to 2099, and email addresses. Values that fail validation are left unchanged. Null text stays
    null and gets an empty list. Rows are processed independently, regardless of their other columns.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    return _rewrite(docs, Feistel(secret))


def restore(docs: DataFrame, secret: bytes) -> DataFrame:
    """Reverse `pseudonymise`. Dates are restored to the same day, but padding or abbreviation may differ.

    A card or account number is misparsed if its pseudonym and an adjacent number happen to pass the checksum together.
    """
    return _rewrite(docs, Feistel(secret, backwards=True)).drop("pseudonyms")


def _rewrite(docs: DataFrame, cipher: Feistel) -> DataFrame:
    output_schema = "text: string, pseudonyms: array<struct<kind: string, start: bigint, end: bigint>>"
    return annotate_texts(docs, partial(_rewrite_block, cipher=cipher), output_schema)


def _rewrite_block(texts: pa.Array, cipher: Feistel) -> pa.StructArray:
    is_candidate = pc.match_substring_regex(
        texts, _PREFILTER_PATTERN.pattern
    ).fill_null(False)
    results = [
        rewrite_text(text, cipher) for text in texts.filter(is_candidate).to_pylist()
    ]
    result_indices = pc.if_else(
        is_candidate, pc.cumulative_sum(is_candidate.cast(pa.int64())), 0
    )
    return arrays.pack_structs(
        text=pc.replace_with_mask(
            texts, is_candidate, pa.array([text for text, _ in results], texts.type)
        ),
        pseudonyms=pa.array(
            [[], *(spans for _, spans in results)], _PSEUDONYM_SPANS_TYPE
        ).take(result_indices),
    )


def rewrite_text(text: str, cipher: Feistel) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the text with its PII permuted, and the (kind, start, end) of each replacement in the output."""
    parts, spans, output_length = [], [], 0
    for line in text.splitlines(keepends=True):
        cursor = 0
        for match, pseudonym in (
            _find_valid_matches(line, cipher) if _PREFILTER_PATTERN.search(line) else ()
        ):
            start = output_length + match.start() - cursor
            parts += [line[cursor : match.start()], pseudonym]
            cursor = match.end()
            output_length = start + len(pseudonym)
            spans.append((match.lastgroup, start, output_length))
        parts.append(line[cursor:])
        output_length += len(line) - cursor
    return "".join(parts), spans


def _find_valid_matches(line: str, cipher: Feistel) -> Iterator[tuple[re.Match, str]]:
    """Yield each valid PII match with its pseudonym.

    A match may fail validation because it includes an unrelated adjacent number. Retry without its trailing
    space-separated groups, then search again from a later start position.
    """
    match = _PII_PATTERN.search(line)
    while match:
        start, end = match.span()
        if (
            pseudonym := FORMATS[match.lastgroup].permute(match[0], cipher)
        ) is not None:
            yield match, pseudonym
            match = _PII_PATTERN.search(line, end)
        else:
            last_space = max(start, line.rfind(" ", start, end))
            match = _PII_PATTERN.match(line, start, last_space) or _PII_PATTERN.search(
                line, start + 1
            )
