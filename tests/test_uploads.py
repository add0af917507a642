"""The upload reader against a plain line-by-line version. The damaged files are made up for the tests."""

import random
import re
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.shop import collect_sorted_rows, table
from tillcast.queries.audits import infer_upload_schemas
from tillcast.queries.features import load_sales_uploads
from tillcast.schema import UPLOADS_SCHEMA
from tillcast.sources import uploads

HEADER = "date,shop_id,item_id,item_price,item_cnt_day"
VALID_LINE = "2015-10-02,1,2,3.5,4"
EDGE_CASE_PRICES = ("1.", ".5", "+1", "1e3", " 1", "NaN", "-", "٣")
FILE_CONTENTS = [
    *(
        None,
        "",
        "\ufeff",
        "\n",
        HEADER,
        f"\n{HEADER}\n{VALID_LINE}",
        f"{HEADER}\r",
        '""\n""\nx',
        ",\n,\n1,",
    ),
    f"\ufeff{HEADER}\r\n{VALID_LINE}\r\n\r\n02.10.2015,,,,\r\n{VALID_LINE}\r",
    f"\ufeff\ufeff{HEADER}\n{VALID_LINE}",
    f'item_cnt_day,note,item_price,item_id,shop_id,"date"\n1,"a ""b"", c",2,"3",4,2015-10-02\n1,a"b,2,3,4,2015-10-02',
    f"{HEADER},date\n{VALID_LINE},2015-10-02",
    f"{HEADER.upper()}\n{VALID_LINE}",
    f'"{HEADER}\n{VALID_LINE}',
    f"{HEADER}\n2015-10-02,9223372036854775807,-9223372036854775808,-0,007\n2015-10-02,9223372036854775808,1,1,1",
    f'{HEADER}\n2015-10-02,1,2,"3,5",4\n2015-10-02,1,2,3,5,4\n2015-02-30,x,2,3,4\n2015-10-02,1.0,2,3,4\n{VALID_LINE[:9]}',
    f"{HEADER}\n"
    + "\n".join(f"2015-10-02,1,2,{price},4" for price in EDGE_CASE_PRICES),
    f'{HEADER},note\n{VALID_LINE},"' + 'long ""text"" ' * 5000 + '"',
]


def make_corrupted_files():
    rng = random.Random(5)
    replacements = ['"', '"', '""', ",", "\n", "\r\n", "\r", " ", "-", ".", "", ""]

    def corrupt(text):
        return "".join(
            rng.choice(replacements) if rng.random() < 0.02 else char for char in text
        )

    return [
        corrupt(
            "\n".join([HEADER, *[VALID_LINE, '"02.10.2015","-1","2","","0.25"'] * 5])
        )
        for _ in range(150)
    ]


def parse_fields(line):
    fields, current, in_quotes = [], "", False
    for char in line + ",":
        in_quotes ^= char == '"'
        if char != "," or in_quotes:
            current += char
            continue
        if '"' in current:
            if current[0] + current[-1] != '""' or '"' in current[1:-1].replace(
                '""', ""
            ):
                return None
            current = current[1:-1].replace('""', '"')
        fields.append(current)
        current = ""
    return None if in_quotes else fields


def parse_header_and_lines(text):
    first, *rest = (text or "").removeprefix("\ufeff").replace("\r\n", "\n").split("\n")
    return (first and parse_fields(first)) or [], [
        (line_no, parse_fields(line)) for line_no, line in enumerate(rest, 2) if line
    ]


def is_integer(field):
    return bool(re.fullmatch("-?[0-9]+", field)) and -(2**63) <= int(field) < 2**63


def is_decimal(field):
    return bool(re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", field))


def parse_date_field(field):
    for date_format in ("%Y-%m-%d", "%d.%m.%Y"):
        try:
            return (
                datetime.strptime(field, date_format).date()
                if re.fullmatch("[0-9.-]{10}", field)
                else None
            )
        except ValueError:
            continue
    return None


def validate_line(header, fields):
    if any(header.count(name) != 1 for name in HEADER.split(",")):
        return ("bad_header",)
    if fields is None or len(fields) != len(header):
        return ("bad_shape",)
    date_str, *numbers = (fields[header.index(name)] for name in HEADER.split(","))
    if not parse_date_field(date_str):
        return ("bad_date",)
    specs = list(
        zip(
            numbers,
            (is_integer, is_integer, is_decimal, is_decimal),
            (int, int, float, float),
            strict=True,
        )
    )
    if not all(field == "" or is_valid(field) for field, is_valid, _ in specs):
        return ("bad_number",)
    return (
        "ok",
        parse_date_field(date_str),
        *(convert(field) if field else None for field, _, convert in specs),
    )


def expected_lines(texts):
    for upload_id, text in sorted(texts.items()):
        header, lines = parse_header_and_lines(text)
        for line_no, fields in lines:
            yield (upload_id, line_no, *validate_line(header, fields), *[None] * 5)[:8]


def expected_columns(texts):
    for upload_id, text in sorted(texts.items()):
        header, lines = parse_header_and_lines(text)
        well_formed_rows = [
            fields for _, fields in lines if fields and len(fields) == len(header)
        ]
        for index, name in enumerate(header):
            values = [fields[index] for fields in well_formed_rows if fields[index]]
            checks = {
                "empty": not values,
                "bigint": all(map(is_integer, values)),
                "double": all(map(is_decimal, values)),
            }
            inferred_type = next(
                (dtype for dtype, matches in checks.items() if matches), "string"
            )
            yield upload_id, index + 1, name, inferred_type, len(values), len(
                well_formed_rows
            ) - len(values)


def make_uploads_df(spark, texts):
    return table(
        spark,
        UPLOADS_SCHEMA,
        [(upload_id, "sales.csv", text) for upload_id, text in texts.items()],
    )


@pytest.mark.parametrize("lines_per_chunk", [1, 3, 1000])
def test_corrupted_files_match_reference(spark, lines_per_chunk):
    texts = dict(enumerate(FILE_CONTENTS + make_corrupted_files()))
    lines = collect_sorted_rows(
        uploads.parse_uploads(make_uploads_df(spark, texts), lines_per_chunk).drop(
            "line"
        )
    )
    assert lines == list(expected_lines(texts))
    assert {line[2] for line in lines} == set(uploads.PARSE_STATUSES)
    assert collect_sorted_rows(
        uploads.infer_schemas(make_uploads_df(spark, texts), lines_per_chunk)
    ) == list(expected_columns(texts))


def test_sample_uploads_match_reference(spark, medium_tables):
    upload_rows = pq.read_table(
        Path(medium_tables, "sales_uploads.parquet")
    ).to_pylist()
    texts = {row["upload_id"]: row["csv_text"] for row in upload_rows}
    assert collect_sorted_rows(load_sales_uploads(spark, medium_tables)) == list(
        expected_lines(texts)
    )
    assert collect_sorted_rows(infer_upload_schemas(spark, medium_tables)) == list(
        expected_columns(texts)
    )


def test_bad_lines_are_quarantined_with_text_and_reason(spark, tmp_path):
    counts = uploads.load_uploads(
        make_uploads_df(
            spark, {1: f"{HEADER}\n{VALID_LINE}\nsoon,1,2,3,4", 2: "what\never"}
        ),
        tmp_path,
    )
    assert +Counter(counts) == {"ok": 1, "bad_date": 1, "bad_header": 1}
    assert collect_sorted_rows(uploads.read_loaded_sales(spark, tmp_path)) == [
        (1, 2, "ok", date(2015, 10, 2), 1, 2, 3.5, 4)
    ]
    expected = [(1, 3, "bad_date", "soon,1,2,3,4"), (2, 2, "bad_header", "ever")]
    assert collect_sorted_rows(uploads.read_quarantine(spark, tmp_path)) == expected


def test_loading_no_uploads_returns_no_rows(spark, awkward_tables):
    assert load_sales_uploads(spark, awkward_tables).count() == 0
