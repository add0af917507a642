"""Loss curves and feature importance for boosted models."""

from collections.abc import Iterator
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.models.ensemble import to_column_major, columns_to_bins
from tillcast.models.examples import LABEL_COL, as_number, get_sample_weight
from tillcast.models.forecaster import Forecaster
from tillcast.sources.results import create_result_dataframe


def compute_staged_errors(
    model: Forecaster, examples_df: DataFrame
) -> list[float | None]:
    """Return the MSE of predicting the mean training label, followed by the MSE after 1, 2, ... trees.

    All stages are evaluated in one pass. If there are no examples, every error is None.
    """
    ensemble = model.ensemble
    mean_label = model.mean_label
    stages = np.arange(model.n_trees + 1)

    def sum_squared_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, weights, *features = np.ascontiguousarray(
                to_column_major(batch["numbers"], 2 + len(ensemble.edges))
            )
            staged_scores = islice(
                ensemble.staged_scores(columns_to_bins(features, ensemble.edges)),
                1,
                None,
            )
            errors = [
                ((labels - scores) ** 2 * weights).sum()
                for scores in chain([mean_label], staged_scores)
            ]
            yield pa.record_batch(
                {
                    "size": stages,
                    "error": errors,
                    "weight": np.full(len(stages), weights.sum()),
                }
            )

    row_array = F.array(
        F.col(LABEL_COL).cast("double"),
        get_sample_weight(examples_df).cast("double"),
        *map(as_number, model.inputs)
    )
    totals_df = examples_df.select(row_array.alias("numbers")).mapInArrow(
        sum_squared_errors, "size long, error double, weight double"
    )
    mse_by_stage = dict(
        totals_df.groupBy("size").agg(F.sum("error") / F.sum("weight")).collect()
    )
    return [mse_by_stage.get(stage) for stage in stages.tolist()]


def compute_loss_curve(
    model: Forecaster, train_df: DataFrame, val_df: DataFrame
) -> DataFrame:
    """Return training and validation MSE by tree count. `is_best` marks the first row with the lowest validation MSE."""
    train_mse = compute_staged_errors(model, train_df)
    val_mse = compute_staged_errors(model, val_df)
    stages = range(1, model.n_trees + 1)
    best_stage = None if val_mse[0] is None else min(stages, key=val_mse.__getitem__)
    return create_result_dataframe(
        train_df.sparkSession,
        [
            (
                stage,
                train_mse[stage],
                val_mse[stage],
                train_mse[0],
                val_mse[0],
                stage == best_stage,
            )
            for stage in stages
        ],
        "n_trees bigint, train_mse double, val_mse double, base_train_mse double, base_val_mse double, is_best boolean",
    )


def compute_feature_importance(model: Forecaster, train_df: DataFrame) -> DataFrame:
    """Return each feature's share of the model's reduction in squared error on the training set.

    Each tree's error reduction is attributed to features in proportion to their split gains.
    """
    error_reduction = np.zeros(len(model.inputs))
    for (mse_before, mse_after), tree in zip(
        pairwise(compute_staged_errors(model, train_df)),
        model.ensemble.trees,
        strict=True,
    ):
        gains = np.bincount(tree.inputs, tree.gains, len(model.inputs))
        error_reduction += (
            max(0.0, mse_before - mse_after) * gains / (gains.sum() or 1.0)
        )
    importances = dict(
        zip(
            model.inputs,
            (error_reduction / (error_reduction.sum() or 1.0)).tolist(),
            strict=True,
        )
    )
    ranking = sorted(importances, key=lambda name: (-importances[name], name))
    return create_result_dataframe(
        train_df.sparkSession,
        [
            (name, importances[name], rank, model.n_train)
            for rank, name in enumerate(ranking, 1)
        ],
        "feature string, importance double, importance_rank bigint, n_train bigint",
    )
