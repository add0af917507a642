"""Build small DataFrames from model fit summaries."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillcast.functions.columns import constant_array


def create_result_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame of plain numbers and strings, like `createDataFrame` but without starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = (dict(zip(schema.names, row, strict=True)) for row in rows)
    return spark.tvf.inline(constant_array(records, schema.simpleString()))
