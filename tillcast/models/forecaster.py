"""A fitted model and the metadata that downstream jobs need to use it."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast import files
from tillcast.functions.numbers import clip
from tillcast.models.ensemble import SCORE_COL, Ensemble
from tillcast.models.examples import is_complete
from tillcast.models.forest import Forest
from tillcast.schema import quoted

_MODEL_CARD_FILE = "card.json"
_MODEL_TYPES = {"boosted": Ensemble, "forest": Forest}


@dataclass(frozen=True)
class Forecaster:
    """A fitted tree ensemble with its feature names, hyperparameters and training data statistics."""

    trees: Ensemble | Forest
    inputs: list[str]
    settings: dict[str, Any]
    n_trees: int
    n_train: int
    mean_label: float
    # Unique per fit and preserved across save and load, so metrics can be traced to their model.
    model_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    @property
    def ensemble(self) -> Ensemble:
        if not isinstance(self.trees, Ensemble):
            raise ValueError("this needs a boosted model")
        return self.trees

    def card(self) -> dict[str, Any]:
        """Return the model card: every field except `trees`, as plain values."""
        return {name: value for name, value in vars(self).items() if name != "trees"}

    def score(
        self,
        df: DataFrame,
        output_col: str = "prediction",
        clipped: bool = False,
        allow_missing: bool = False,
    ) -> DataFrame:
        """Add a prediction column to a batch or streaming DataFrame, without a shuffle.

        A row with a missing feature value fails the job, or gets a null prediction if `allow_missing` is set.
        """
        if missing_cols := [name for name in self.inputs if name not in df.columns]:
            raise ValueError(f"the rows lack the model's inputs {missing_cols}")
        scored_df = self.trees.with_score(df, self.inputs)
        on_missing = (
            F.lit(None)
            if allow_missing
            else F.raise_error("cannot score a row with a missing input")
        )
        score = F.when(
            is_complete(self.inputs), clip(SCORE_COL) if clipped else F.col(SCORE_COL)
        ).otherwise(on_missing)
        return scored_df.select(
            *(quoted(name) for name in df.columns if name != output_col),
            score.alias(output_col),
        )

    def save(self, spark: SparkSession, path: files.Location) -> None:
        """Save the model to a directory, replacing any existing model.

        The trees are written to a new subdirectory before the model card is updated to point to it, so an
        interrupted save leaves the previous model loadable.
        """
        card_path = files.join(path, _MODEL_CARD_FILE)
        trees_dir = f"trees/{uuid.uuid4().hex}"
        if files.exists(spark, card_path) and "model_id" not in files.read_json(
            spark, card_path
        ):
            raise FileExistsError(
                f"{card_path} is not a model's card; name another folder"
            )
        self.trees.save(spark, files.join(path, trees_dir))
        [model_type] = (
            name
            for name, model_cls in _MODEL_TYPES.items()
            if isinstance(self.trees, model_cls)
        )
        files.write_json(
            spark, card_path, self.card() | {"kind": model_type, "folder": trees_dir}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: files.Location) -> Forecaster:
        """Load the model from the most recently completed save."""
        card = files.read_json(spark, files.join(path, _MODEL_CARD_FILE))
        trees = _MODEL_TYPES[card.pop("kind")].load(
            spark, files.join(path, card.pop("folder"))
        )
        return cls(trees, **card)
