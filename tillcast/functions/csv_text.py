"""Strict parsing of CSV files stored in a string column, where each row may have a different header.

Spark's CSV reader requires one schema for all files and silently repairs malformed quoting, so it can
neither read these files nor report which lines are malformed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either fully quoted with inner quotes doubled, or contains no quotes. Possessive quantifiers
# keep matching linear and avoid stack overflows on long lines.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_WELL_QUOTED_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_INTEGER = r"\A-?[0-9]++\z"
_DECIMAL = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_BYTE_ORDER_MARK = "\ufeff"


def split_lines(text: Column) -> Column:
    """Strip a leading byte order mark and split on LF or CRLF, keeping empty lines."""
    body = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    return F.split(body, r"\r?\n")


def _unquote(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields. Returns null if the quoting is malformed."""
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1)
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_WELL_QUOTED_LINE), F.transform(fields, _unquote)
    )


def strict_integer(field: Column) -> Column:
    """Parse `[-]digits` as a bigint. Returns null for any other input or on 64-bit overflow."""
    return F.when(field.rlike(_INTEGER), field.try_cast("bigint"))


def strict_decimal(field: Column) -> Column:
    """Parse `[-]digits[.digits]` as a double. Returns null for any other input."""
    return F.when(field.rlike(_DECIMAL), field.try_cast("double"))
