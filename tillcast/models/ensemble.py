"""Fitted boosted tree ensembles and shuffle-free scoring."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast import files
from tillcast.models.examples import as_number
from tillcast.models.trees import Tree

# Temporary column for a model's raw score.
SCORE_COL = "_score"


def input_array(inputs: Sequence[str]) -> Column:
    """Combine the feature columns into a single array of doubles."""
    return F.array(*map(as_number, inputs))


def digitize(values: np.ndarray, edges: Sequence[float]) -> np.ndarray:
    """Return each value's bin index: the number of ascending `edges` at or below it. NaN goes in the last bin.

    The binary search is vectorized across all values, which is several times faster than `np.searchsorted`.
    """
    n_steps = len(edges).bit_length()
    values = np.ascontiguousarray(values)
    descending_edges = np.full(2**n_steps, -np.inf)
    descending_edges[: len(edges)] = edges[::-1]
    n_above = np.zeros(len(values), np.min_scalar_type(len(edges)))
    for step in (2**power for power in reversed(range(n_steps))):
        n_above += (
            values < descending_edges[step - 1 :].take(n_above)
        ) * n_above.dtype.type(step)
    return len(edges) - n_above


def columns_to_bins(
    columns: Iterable[np.ndarray], edges: Sequence[Sequence[float]]
) -> np.ndarray:
    """Bin the columns into a matrix with one row per feature, using the smallest integer dtype that fits."""
    bins = [
        digitize(column, feature_edges)
        for feature_edges, column in zip(edges, columns, strict=True)
    ]
    return np.array(bins, np.min_scalar_type(max(map(len, edges))))


def to_column_major(rows: pa.ListArray, n_columns: int) -> np.ndarray:
    """Transpose per-row arrays into a matrix of shape (n_columns, n_rows).

    Spark transfers one array per row to Python several times faster than the same values as separate columns.
    """
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), n_columns).T


def to_bins(rows: pa.ListArray, edges: Sequence[Sequence[float]]) -> np.ndarray:
    """Bin a batch of `input_array` values into a matrix with one row per feature."""
    return columns_to_bins(to_column_major(rows, len(edges)), edges)


@dataclass(frozen=True)
class Ensemble:
    """A fitted model: the lower bin edges per feature, an initial score, and the trees whose leaf values add to it."""

    edges: list[list[float]]
    start: float
    trees: list[Tree]

    def staged_scores(self, bins: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the initial scores, then the cumulative scores after each tree."""
        return accumulate(
            (tree.values_of(bins) for tree in self.trees),
            initial=np.full(bins.shape[1], self.start),
        )

    def scores(self, bins: np.ndarray) -> np.ndarray:
        return sum(
            (tree.values_of(bins) for tree in self.trees),
            np.full(bins.shape[1], self.start),
        )

    def column(
        self,
        inputs: Sequence[str],
        batch_fn: Callable[[np.ndarray], pa.Array],
        return_type: str,
    ) -> Column:
        """Build a column with an Arrow UDF that applies `batch_fn` to each batch of binned features."""

        @F.arrow_udf(return_type)
        def evaluate_batch(rows: pa.Array) -> pa.Array:
            return batch_fn(to_bins(rows, self.edges))

        return evaluate_batch(input_array(inputs))

    def with_score(self, df: DataFrame, inputs: Sequence[str]) -> DataFrame:
        return df.withColumn(
            SCORE_COL,
            self.column(inputs, lambda bins: pa.array(self.scores(bins)), "double"),
        )

    def save(self, spark: SparkSession, model_dir: files.Location) -> None:
        payload = vars(self) | {"trees": [tree._asdict() for tree in self.trees]}
        files.write_json(spark, files.join(model_dir, "ensemble.json"), payload)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: files.Location) -> Ensemble:
        payload = files.read_json(spark, files.join(model_dir, "ensemble.json"))
        return cls(**payload | {"trees": [Tree(**tree) for tree in payload["trees"]]})
