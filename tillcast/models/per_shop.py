"""One boosted model per shop, each fitted only on that shop's examples and with its own bin edges.

All shops are trained in the same passes over the data. Large shops span many tasks, and small shops share a task.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import clip
from tillcast.models.blocks import split_by_group
from tillcast.models.boosting import TrainingSet, fit_ensembles
from tillcast.models.ensemble import Ensemble, input_array, to_bins
from tillcast.models.settings import STANDARD_SETTINGS, BoostingSettings


@dataclass(frozen=True)
class ShopModels:
    """Per-shop ensembles and training example counts, with the global mean label as a fallback."""

    ensembles: dict[int, Ensemble]
    n_train: dict[int, int]
    inputs: list[str]
    mean_label: float

    def score(self, examples: DataFrame) -> DataFrame:
        """Add the shop's `n_train` and clipped `prediction`. Shops without a model fall back to the mean label."""
        ensembles = self.ensembles
        n_train = self.n_train
        mean_label = self.mean_label

        @F.arrow_udf("struct<n_train: bigint, score: double>")
        def score_by_shop(shop_ids: pa.Array, inputs: pa.Array) -> pa.Array:
            train_counts = np.zeros(len(shop_ids), np.int64)
            scores = np.full(len(shop_ids), mean_label)
            batch = pa.record_batch(
                {"group": shop_ids, "inputs": inputs, "place": np.arange(len(shop_ids))}
            )
            for shop_id, shop_rows in split_by_group(batch.drop_null()):
                if ensemble := ensembles.get(shop_id):
                    train_counts[shop_rows["place"]] = n_train[shop_id]
                    scores[shop_rows["place"]] = ensemble.scores(
                        to_bins(shop_rows["inputs"], ensemble.edges)
                    )
            return pa.StructArray.from_arrays(
                [train_counts, scores], ["n_train", "score"]
            )

        result = score_by_shop(F.col("shop_id"), input_array(self.inputs))
        return examples.withColumns(
            {"n_train": result["n_train"], "prediction": clip(result["score"])}
        )


def fit_per_shop(
    examples: DataFrame, settings: BoostingSettings = STANDARD_SETTINGS
) -> ShopModels:
    """Fit boosted trees for every shop that has examples. Raises an error if `examples` is empty."""
    train_set = TrainingSet.of(examples, settings.max_bins, by="shop_id")
    return ShopModels(
        fit_ensembles(train_set, settings),
        train_set.n_examples,
        train_set.inputs,
        train_set.mean_label,
    )
