"""An MLlib random forest that uses the same feature binning as the boosted model."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession

from tillcast.files import Location
from tillcast.models import binning
from tillcast.models.ensemble import SCORE_COL
from tillcast.models.examples import LABEL_COL, WEIGHT_COL, get_sample_weight
from tillcast.scratch import checkpoint

_EXAMPLES_PER_TASK = 50_000
_VECTOR_COL = "_bins"


@dataclass(frozen=True)
class Forest:
    """A fitted pipeline that bins the features and averages the trees' predictions."""

    pipeline: PipelineModel

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        inputs: Sequence[str],
        n_rows: int,
        max_bins: int,
        **settings,
    ) -> Forest:
        """Fit each tree on a bootstrap sample of individual examples. `settings` go to `RandomForestRegressor`."""
        bin_cols = binning.bin_columns(inputs)
        # Strip Bucketizer's categorical metadata, which would make MLlib ignore the order of the bins.
        ordinal_exprs = ", ".join(f"{name} + 0 AS {name}_no" for name in bin_cols)
        encoders = [
            binning.fit_bucketizer(examples, inputs, max_bins),
            SQLTransformer(statement=f"SELECT *, {ordinal_exprs} FROM __THIS__"),
            VectorAssembler(
                inputCols=[f"{name}_no" for name in bin_cols],
                outputCol=_VECTOR_COL,
                handleInvalid="keep",
            ),
        ]
        encoded_df = PipelineModel(encoders).transform(
            binning.with_values(examples, inputs)
        )
        # MLlib samples by row position, so partitioning and sort order must depend only on the data, not the cluster.
        sorted_df = encoded_df.repartition(
            math.ceil(n_rows / _EXAMPLES_PER_TASK), *bin_cols
        ).sortWithinPartitions(*bin_cols, LABEL_COL)
        col_params = {
            "featuresCol": _VECTOR_COL,
            "labelCol": LABEL_COL,
            "weightCol": WEIGHT_COL,
            "predictionCol": SCORE_COL,
        }
        regressor = RandomForestRegressor(
            maxBins=max_bins + 1, **col_params, **settings
        )
        model = regressor.fit(
            checkpoint(
                sorted_df.select(
                    _VECTOR_COL,
                    LABEL_COL,
                    get_sample_weight(examples).alias(WEIGHT_COL),
                )
            )
        )
        return cls(PipelineModel([*encoders, model]))

    def with_score(self, df: DataFrame, inputs: Sequence[str]) -> DataFrame:
        return self.pipeline.transform(binning.with_values(df, inputs))

    def save(self, spark: SparkSession, path: Location) -> None:
        self.pipeline.write().session(spark).save(str(path))

    @classmethod
    def load(cls, spark: SparkSession, path: Location) -> Forest:
        return cls(PipelineModel.read().session(spark).load(str(path)))
