"""Convert monthly features into examples: rows of finite numeric features and a label."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.periods import Period
from tillcast.schema import COUNT_COL, MONTH_COL, quoted

LABEL_COL = COUNT_COL
# Optional sample weight column: the number of identical examples that a row represents.
WEIGHT_COL = "n_examples"
# Columns whose name contains this substring hold free text, which a model cannot use.
NAME_MARKER = "_name"


def drop_name_columns(features_df: DataFrame) -> DataFrame:
    """Drop every column with NAME_MARKER in its name."""
    return features_df.drop(
        *(name for name in features_df.columns if NAME_MARKER in name)
    )


def get_input_names(features_df: DataFrame) -> list[str]:
    """Return the feature names in order, excluding the label, weight and name columns. IDs are treated as numeric."""
    return [
        name
        for name in drop_name_columns(features_df).columns
        if name not in (LABEL_COL, WEIGHT_COL)
    ]


def as_number(name: str) -> Column:
    """Cast a column to double. Extra catalog columns arrive as strings; non-numeric values become null."""
    return F.col(quoted(name)).try_cast("double")


def is_complete(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all the given columns hold finite numbers."""
    return reduce(
        and_, (F.abs(as_number(name)) < math.inf for name in columns)
    ).eqNullSafe(True)


def to_examples(features_df: DataFrame) -> DataFrame:
    """Drop the name columns and keep the rows whose remaining values are all finite numbers."""
    numeric_df = drop_name_columns(features_df)
    return numeric_df.where(is_complete(numeric_df.columns))


def get_incomplete_rows(features_df: DataFrame) -> DataFrame:
    """The rows that `to_examples` leaves out for a missing input or label."""
    return features_df.where(~is_complete(drop_name_columns(features_df).columns))


def filter_to_months(examples_df: DataFrame, period: Period) -> DataFrame:
    """Keep the examples whose month overlaps the period."""
    return examples_df.where(period.touches_month(F.col(MONTH_COL)))


def get_sample_weight(examples_df: DataFrame) -> Column:
    """Return the sample weight column, or a literal 1 if it is absent."""
    return F.col(WEIGHT_COL) if WEIGHT_COL in examples_df.columns else F.lit(1)


def weighted_mean(value: Column) -> Column:
    """Return an aggregate expression for the mean of `value` weighted by WEIGHT_COL, which must be present."""
    return F.sum(value * F.col(WEIGHT_COL)) / F.sum(WEIGHT_COL)


def assemble_features(
    examples_df: DataFrame, key_cols: Sequence[str] = ()
) -> DataFrame:
    """Select `key_cols`, a `features` array and the `label`, in an estimator-agnostic format."""
    features = F.array(*map(as_number, get_input_names(examples_df)))
    return examples_df.select(
        *key_cols, features.alias("features"), F.col(LABEL_COL).alias("label")
    )
