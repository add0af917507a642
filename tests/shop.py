"""Small test datasets. All rows, including the malformed ones, are synthetic."""

import csv
import math
import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillcast import schema
from tillcast.sources import readers

# Date, shop, item, price and quantity. A record's `row_seq` is its 1-based position in the list.
SALES = [
    ("1999-12-31", 1, 10, 100, 1),  # before the training window
    ("2013-01-05", 1, 10, 100, 2),
    ("20.01.2013", 1, 10, 200, 3),
    ("2013-01-21", 1, 10, 900, -1),  # a return
    ("2015-09-30", 2, 11, 50, 25),  # the last training day, above the cap
    ("2015-10-01", 1, 10, 100, 15),
    ("2015-10-15", 1, 10, 120, 4),
    ("2015-10-15", 1, 10, 140, 6),  # a second sale on the same day
    ("02.10.2015", 2, 11, 50, 3),
    ("2015-10-31", 2, 11, 70, 0),  # a zero quantity
    ("2015-10-10", 1, 12, 10, 30),  # an item with an unknown category
    ("2015-10-11", 3, 10, 100, 1),  # a shop-item pair outside the forecast grid
    ("2015-10-12", 1, 99, 10, 1),  # an unknown item
    ("2015-10-20", 1, 10, 100, -2),  # a return after the last sale
    ("2015-11-01", 1, 10, 100, 1),  # the first day after the validation window
    ("2015-02-30", 1, 10, 100, 1),  # an invalid date
]
ITEMS = [(10, 'Alpha "A", boxed', 1), (11, " Béta\nsecond line\\", 2), (12, "Gamma", 9)]
CATEGORIES = [(1, "Books"), (2, "Games"), (3, "Music")]
GRID = [(0, 1, 10), (1, 2, 11), (2, 1, 12), (3, 2, 10)]

EDGE_CASE_NAMES = [
    *("a,b", '"', '""x', "tail\\", '\\"', "  padded "),
    *("two\nlines", "dos\r\nlines", "\r", "#1", "null", "é🎁"),
]
MALFORMED_DATES = [
    *(
        None,
        "",
        "unknown",
        "2015-1",
        "2015-10-1",
        " 2015-10-01",
        "2015-10-01 ",
        "2015-10-01\n",
        "1.10.2015",
    ),
    *(
        "2015-02-29",
        "31.04.2015",
        "0000-01-01",
        "2015-10-01T10:00:00",
        "2015-10-01 25:00:00",
        "٢٠١٥-١٠-٠١",
    ),
]
# Parseable formats first, then similar but unsupported ones.
TILL_DATE_FORMATS = [
    *(
        "%Y%m%d",
        "%Y/%-m/%-d",
        "%Y.%m.%d",
        "%m/%d/%Y",
        "%d/%m/%Y",
        "%-m-%-d-%y",
        "%-d.%-m.%y",
    ),
    *("%d %B %Y", "%-d-%b-%y", "%B %-d, %Y", "%b %d %y"),
    *("%Y-%m/%d", "%d %m %Y", "%d-%b %Y", "%d.%b.%Y", "%y%m%d", "%B %Y", "%b %d,%Y"),
]
TILL_TIMES = [
    *(
        "T00:00:00",
        " 0:00",
        " 12:00:00 AM",
        " 12:00 PM",
        " 9:05",
        "T23:59:59",
        " 1:30:00 pm",
        " 00:00:01",
    ),
    *(" 24:00", " 0:30 AM", " 13:00 PM", " 10:60", " 10", "  10:00"),
]
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_table(table_schema: schema.TableSchema, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table, padding rows that are shorter than the schema with nulls."""
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in table_schema.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(table_schema, row, strict=False)) for row in rows], arrow_schema
    )


def table(
    spark: SparkSession, table_schema: schema.TableSchema, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(
        arrow_table(table_schema, rows), schema.to_ddl(table_schema)
    )


def numbered(records: Iterable[Sequence], first: int = 1) -> list[tuple]:
    return [(row_number, *record) for row_number, record in enumerate(records, first)]


def raw_sales(spark: SparkSession, records: Iterable[Sequence]) -> DataFrame:
    return table(spark, schema.SALES_SCHEMA, numbered(records))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def stop(*_) -> None:
    """Simulate a job interruption when patched in place of a step."""
    raise InterruptedError


def write_csv(
    path: Path, header: Sequence[str], rows: Iterable[Sequence], line_end: str = "\n"
) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as stream:
        csv.writer(stream, lineterminator=line_end).writerows([header, *rows])
    return path


def read_csv_parts(folder: str | Path) -> tuple[list[str], list[list[str]]]:
    """Return the common header of a folder's CSV part files and their rows in file name order."""
    headers, rows = set(), []
    for part_file in sorted(Path(folder).glob("part-*.csv")):
        with part_file.open(encoding="utf-8", newline="") as stream:
            header, *data_rows = csv.reader(stream)
        headers.add(tuple(header))
        rows += data_rows
    [header] = headers
    return list(header), rows


def write_source_folder(folder: Path, sales: Iterable[Sequence] = SALES) -> Path:
    sales_header = (
        "row_seq",
        "date",
        "shop_id",
        "item_id",
        "item_price",
        "item_cnt_day",
    )
    write_csv(folder / readers.SALES_FILE, sales_header, numbered(sales))
    write_csv(folder / readers.ITEMS_FILE, list(schema.ITEMS_SCHEMA), ITEMS)
    write_csv(
        folder / readers.CATEGORIES_FILE, list(schema.CATEGORIES_SCHEMA), CATEGORIES
    )
    write_csv(folder / readers.GRID_FILE, ("ID", "shop_id", "item_id"), GRID)
    return folder


def write_edge_case_tables(folder: Path, n_records: int = 3000) -> None:
    """Write warehouse tables with many nulls, duplicates, very large IDs and boundary dates.

    The data is skewed: one shop-item pair has a third of the sales.
    """
    rng = random.Random(7)
    shops = [None, -1, 0, 1, 2, 3, 2**40]
    items = [None, -5, *range(12), 2**33, 2**33 + 1]
    boundary_dates = "1999-12-31 2000-01-01 2012-12-31 2013-01-01 2015-08-31 2015-10-18 2015-10-31 2015-11-01 2031-05-17"

    def make_sales_record() -> tuple:
        day = date(2015, 11, 3) - timedelta(days=rng.randrange(rng.choice([100, 1100])))
        day = (
            date.fromisoformat(rng.choice(boundary_dates.split()))
            if rng.random() < 0.1
            else day
        )
        date_strings = [
            f"{day}",
            f"{day:%d.%m.%Y}",
            f"{day} 00:00:00",
            f"{day} 23:59:59",
            rng.choice(MALFORMED_DATES),
        ]
        pair = (
            (0, 0) if rng.random() < 1 / 3 else (rng.choice(shops), rng.choice(items))
        )
        price = rng.choice(
            [
                None,
                math.nan,
                math.inf,
                0.0,
                -3.5,
                0.09,
                1999.0,
                *[9.99, 12.5, 10.25, 11.0] * 5,
            ]
        )
        quantity = rng.choice(
            [
                None,
                math.nan,
                math.inf,
                -math.inf,
                -2.0,
                0.0,
                0.25,
                20.0,
                1500.0,
                *[1.0, 2.0] * 8,
            ]
        )
        loaded_at = datetime.combine(day, time()) + timedelta(
            rng.choice([1, 2, 7, 8, 40]), 0, rng.choice([0, -1])
        )
        return (
            *rng.choices(date_strings, [12, 4, 1, 1, 1]),
            *pair,
            price,
            quantity,
            rng.choice([loaded_at] * 9 + [None]),
        )

    def make_till_record() -> tuple:
        till = rng.choice([None, 2**40, *range(40)])
        day = date(2015, 11, 3) - timedelta(days=rng.randrange(400))
        day = (
            day.replace(rng.choice([1677, 1678, 1969, 1970, 2069, 2261, 2262]))
            if rng.random() < 0.1
            else day
        )
        text = day.strftime(rng.choice(TILL_DATE_FORMATS)) + rng.choice(
            [""] * len(TILL_TIMES) + TILL_TIMES
        )
        return (
            till,
            rng.choice(
                [text] * 6 + [text.upper(), f"  {text} ", rng.choice(MALFORMED_DATES)]
            ),
            *make_sales_record()[1:-1],
        )

    records = [make_sales_record() for _ in range(n_records)]
    catalog = [
        (item, rng.choice([None, "", *EDGE_CASE_NAMES]), (item or 0) % 3)
        for item in items
        if item != 4
    ]
    catalog = [row for row in catalog if row[0] not in (5, 6)] + [
        (5, "no category", None),
        (6, "unlisted", 77),
    ]
    catalog += [
        catalog[3],
        (2, "relisted", 1),
        (3, "relisted as unlisted", -9),
        (500, "never sold", 1),
    ]
    pairs = [
        (shop, item)
        for shop in (*shops, 55)
        for item in (*items, 500)
        if shop != 3 and item != 7
    ]
    tables = {
        "daily_sales": (schema.SALES_SCHEMA, numbered(records + records[:50])),
        "catalog_items": (schema.ITEMS_SCHEMA, catalog),
        "item_categories": (
            schema.CATEGORIES_SCHEMA,
            [(0, ""), (1, "x"), (1, "y"), (2, None), (3, "empty"), (None, "lost")],
        ),
        "forecast_grid": (schema.GRID_SCHEMA, numbered(pairs + [(0, 0)] * 3, first=0)),
        "sales_uploads": (schema.UPLOADS_SCHEMA, []),
        "till_records": (
            schema.TILL_RECORDS_SCHEMA,
            numbered(make_till_record() for _ in range(n_records)),
        ),
    }
    for name, (table_schema, rows) in tables.items():
        pq.write_table(
            arrow_table(table_schema, rows),
            folder / f"{name}.parquet",
            row_group_size=500,
        )
