"""A versioned model registry that promotes a new model only if it outperforms the live one.

Each version is saved in its own folder. Its outcome is then committed to a sequentially numbered log, whose
latest entry identifies the live version. An interrupted run therefore exposes no partial changes to readers,
and only one of two concurrent runs can commit.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast import files
from tillcast.files import Location
from tillcast.functions.columns import unique_column_name
from tillcast.models.fitting import fit_boosted_trees
from tillcast.models.forecaster import Forecaster
from tillcast.models.settings import STANDARD_SETTINGS, BoostingSettings
from tillcast.operators.evaluation import grid_metrics
from tillcast.plans.stages import Report, load_examples
from tillcast.schema import MONTH_COL
from tillcast.sources.readers import read_grid

log = logging.getLogger(__name__)

_HISTORY_SCHEMA = (
    "entry bigint, action string, version bigint, model_id string, first_month bigint, last_month bigint, "
    "n_train bigint, rmse double, rival_rmse double, live_version bigint"
)


@dataclass(frozen=True)
class ModelStore:
    """A registry of model versions stored in `folder`, numbered from 1."""

    spark: SparkSession
    folder: Location

    def retrain(
        self,
        train_folder: Location,
        val_folder: Location,
        grid_folder: Location,
        settings: BoostingSettings = STANDARD_SETTINGS,
    ) -> Report:
        """Fit and save a new version, and promote it if its grid RMSE is lower than the live model's.

        The live model is re-evaluated on the same validation set, since its recorded RMSE may be for a different month.
        """
        spark, entries = self.spark, self._entries()
        train, _ = load_examples(
            spark, train_folder, files.join(self.folder, "set_aside", "train")
        )
        val, _ = load_examples(
            spark, val_folder, files.join(self.folder, "set_aside", "val")
        )
        grid = read_grid(spark, grid_folder)
        live_pred_col = unique_column_name(val, "rival") if entries else None

        model = fit_boosted_trees(train, settings)
        version = 1 + max((record["version"] for record in entries), default=0)
        model.save(spark, self._model_folder(model.model_id))
        scored = model.score(
            self.load().score(val, live_pred_col) if live_pred_col else val
        )
        metrics = (
            grid_metrics(grid, scored, model.mean_label, live_pred_col).first().asDict()
        )
        live_rmse = metrics.pop("rival_rmse", None)
        should_promote = (
            not entries or live_rmse is not None and metrics["rmse"] < live_rmse
        )
        month_range = (
            train.agg(
                F.min(MONTH_COL).alias("first_month"),
                F.max(MONTH_COL).alias("last_month"),
            )
            .first()
            .asDict()
        )
        outcome = {
            "rival_rmse": live_rmse,
            "live_version": version if should_promote else entries[-1]["live_version"],
        }
        entry = (
            {"action": "train", "version": version}
            | model.card()
            | month_range
            | metrics
            | outcome
        )
        return self._publish(entries, entry)

    def restore(self, version: int) -> Report:
        """Roll back the live model to an earlier version without refitting it."""
        entries = self._entries()
        restored = {
            "version": version,
            "model_id": self._model_id(entries, version),
            "live_version": version,
        }
        return self._publish(entries, {"action": "restore"} | restored)

    def load(self, version: int | None = None) -> Forecaster:
        """Load a saved model version, defaulting to the live one."""
        if not (entries := self._entries()):
            raise FileNotFoundError(f"no model has been stored in {self.folder}")
        model_id = self._model_id(
            entries, entries[-1]["live_version"] if version is None else version
        )
        return Forecaster.load(self.spark, self._model_folder(model_id))

    def history(self) -> DataFrame:
        """Return one row per log entry, with the version trained or restored and the resulting live version."""
        return self.spark.read.json(
            files.join(self.folder, "log"), _HISTORY_SCHEMA, multiLine=True
        )

    def _model_folder(self, model_id: str) -> str:
        return files.join(self.folder, "models", model_id)

    def _model_id(self, entries: list[Report], version: int) -> str:
        for entry in entries:
            if entry["version"] == version:
                return entry["model_id"]
        raise ValueError(f"there is no version {version} in {self.folder}")

    def _entry_file(self, number: int) -> str:
        return files.join(self.folder, "log", f"{number:08}.json")

    def _entries(self) -> list[Report]:
        n_entries = files.count_entries(
            self.spark, files.join(self.folder, "log"), "*.json"
        )
        return [
            files.read_json(self.spark, self._entry_file(number))
            for number in range(1, n_entries + 1)
        ]

    def _publish(self, entries: list[Report], entry: Report) -> Report:
        entry = {"entry": len(entries) + 1} | entry
        files.publish_json(self.spark, self._entry_file(entry["entry"]), entry)
        log.info(
            "%s version %d; version %d is live",
            entry["action"],
            entry["version"],
            entry["live_version"],
        )
        return entry
