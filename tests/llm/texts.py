"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "north": "th er an sh ing ed st ble on re".split(),
    "south": "ción que os ll ado ñ ra mi ue ja".split(),
    "east": "ни ко ва сто пре ли ще да ру ем".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\n",
    "\0",
    "x",
    "İß é 🎁 中文",
    "a\r\nb\tc\x0bd\x0ce",
]
# Names that the operators use for their intermediate and output columns.
INTERNAL_COLUMN_NAMES = (
    "key _key _row _result _portions _leads _key_hash count start end entry block place draw label size cell point "
    "score lang_pred n_words n_hit item_ids removed_spans removed_lines kept_bytes pseudonyms component_id license"
).split()


def make_prose(seed: int, n_words: int, language: str = "north") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def table(
    spark: SparkSession,
    schema_ddl: str,
    rows: Iterable[Sequence],
    n_partitions: int = 3,
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table, schema_ddl).repartition(n_partitions)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], n_partitions: int = 3
) -> DataFrame:
    """Build a (doc_id, text) DataFrame, adding all INTERNAL_COLUMN_NAMES and a column whose name needs quoting."""
    extra_columns = dict.fromkeys([*INTERNAL_COLUMN_NAMES, "a.b c"], F.lit("extra"))
    return table(spark, "doc_id long, text string", rows, n_partitions).withColumns(
        extra_columns
    )


def plain(value):
    """Recursively convert Row objects to plain tuples."""
    if isinstance(value, tuple):
        return tuple(map(plain, value))
    return list(map(plain, value)) if isinstance(value, list) else value


def assert_rows(df: DataFrame, columns: str, expected: Iterable[tuple]) -> None:
    """Assert that the named columns contain exactly the expected rows, in any order."""
    actual = plain(df.select(*columns.split()).collect())
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def assert_extra_columns_preserved(df: DataFrame, replaced: str = "") -> None:
    preserved_columns = [
        name for name in INTERNAL_COLUMN_NAMES if name not in replaced.split()
    ]
    assert len(df.columns) == len(set(df.columns))
    assert set(df.select(*preserved_columns, "`a.b c`").first()) == {"extra"}
