"""Run the four stages with shared parameters, resuming from the first stale stage.

Each completed stage writes a receipt: a JSON manifest of its parameters and the fingerprints of its input
and output files. The stage is up to date as long as all three still match. Partial output, new source
files, changed parameters or a rerun of an upstream stage invalidate it.
"""

import hashlib
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from tillcast import files
from tillcast.files import Location
from tillcast.functions.dates import SALE_DAY_FORMATS
from tillcast.models.settings import STANDARD_SETTINGS, BoostingSettings
from tillcast.periods import TRAIN_VAL, Windows
from tillcast.plans import stages
from tillcast.plans.stages import Report
from tillcast.sources.readers import CATEGORIES_FILE, GRID_FILE, ITEMS_FILE, SALES_FILE

log = logging.getLogger(__name__)

STAGES = ("split", "prepare", "train", "evaluate")


class StageResult(NamedTuple):
    """A stage's report, and whether the stage ran or was skipped as up to date."""

    ran: bool
    report: Report


class _Stage(NamedTuple):
    action: Callable[..., Report]
    arguments: tuple
    parameters: dict[str, Any]
    reads: Sequence[str]
    writes: Sequence[str]


def fingerprint(spark: SparkSession, locations: Sequence[str]) -> list[int] | None:
    """Hash the names, sizes and modification times of all files under `locations`, or return None if a location is missing.

    This only lists files and triggers no Spark job, so it is cheap regardless of file size.
    """
    if not all(files.exists(spark, location) for location in locations):
        return None
    n_files = digest = 0
    for location in locations:
        for file_info in files.list_data_files(spark, location):
            n_files += 1
            # XOR the hashes so that the digest is independent of listing order.
            digest ^= int.from_bytes(
                hashlib.blake2b(json.dumps(file_info).encode(), digest_size=8).digest()
            )
    return [n_files, digest]


@dataclass(frozen=True)
class Workflow:
    """A pipeline from the four files in `source_folder` to splits, features, a model and metrics in `work_folder`.

    Dates are parsed with `day_formats`, unless `infer_dates_by` names a till column to infer formats by.
    `multiline` allows line breaks in quoted fields of the sales data.
    """

    spark: SparkSession
    source_folder: Location
    work_folder: Location
    windows: Windows = field(default_factory=lambda: TRAIN_VAL)
    settings: BoostingSettings = STANDARD_SETTINGS
    day_formats: Sequence[str] = SALE_DAY_FORMATS
    file_format: str = "csv"
    infer_dates_by: str | None = None
    multiline: bool = False

    def __post_init__(self) -> None:
        if not {"train", "val"} <= set(self.windows):
            raise ValueError(
                f"a workflow needs the windows 'train' and 'val', not {list(self.windows)}"
            )

    @property
    def splits_folder(self) -> str:
        return files.join(self.work_folder, "splits")

    @property
    def prepared_folder(self) -> str:
        return files.join(self.work_folder, "prepared")

    @property
    def model_location(self) -> str:
        return files.join(self.work_folder, "model")

    @property
    def metrics_file(self) -> str:
        return files.join(self.work_folder, "metrics.json")

    def run(self, until: str = STAGES[-1]) -> dict[str, StageResult]:
        """Run the STAGES in order through `until`, skipping any that are up to date."""
        return {
            name: self._bring_up_to_date(name)
            for name in STAGES[: STAGES.index(until) + 1]
        }

    def run_stage(self, name: str) -> StageResult:
        """Run a single stage if it is stale. The persisted output of all upstream stages must be complete."""
        for upstream in STAGES[: STAGES.index(name)]:
            if not self._receipt_if_intact(upstream):
                raise RuntimeError(
                    f"stage {name} needs the complete output of stage {upstream}"
                )
        return self._bring_up_to_date(name)

    def metrics(self) -> Report:
        """Return the saved metrics, raising if the model has changed since they were computed."""
        metrics = files.read_json(self.spark, self.metrics_file)
        train_receipt = self._receipt_if_intact("train")
        if (
            not train_receipt
            or train_receipt["report"]["model_id"] != metrics["model_id"]
        ):
            raise RuntimeError(
                "the recorded metrics are those of an earlier model; run the evaluate stage"
            )
        return metrics

    def _stage(self, name: str) -> _Stage:
        source_path = self.source_folder
        model_path = self.model_location
        sales_path = files.join(source_path, SALES_FILE)
        split_paths = [
            stages.get_split_folder(self.splits_folder, split)
            for split in ("train", "val")
        ]
        train_path, val_path = (
            files.join(self.prepared_folder, split) for split in ("train", "val")
        )
        window_bounds = {
            split: [str(period.start), str(period.end)]
            for split, period in self.windows.items()
        }
        date_config = self.infer_dates_by or list(self.day_formats)
        format_options = [self.file_format, self.multiline]
        return {
            "split": _Stage(
                (
                    stages.split_with_inferred_dates
                    if self.infer_dates_by
                    else stages.split_sales
                ),
                arguments=(
                    sales_path,
                    self.splits_folder,
                    self.windows,
                    date_config,
                    *format_options,
                ),
                parameters={
                    "windows": window_bounds,
                    "dates": date_config,
                    "formats": format_options,
                },
                reads=[sales_path],
                writes=split_paths,
            ),
            "prepare": _Stage(
                stages.prepare_splits,
                arguments=(
                    *split_paths,
                    source_path,
                    self.prepared_folder,
                    *format_options,
                ),
                parameters={"formats": format_options},
                reads=[
                    *split_paths,
                    files.join(source_path, ITEMS_FILE),
                    files.join(source_path, CATEGORIES_FILE),
                ],
                writes=[train_path, val_path],
            ),
            "train": _Stage(
                stages.train_model,
                arguments=(train_path, model_path, self.settings),
                parameters=asdict(self.settings),
                reads=[train_path],
                writes=[model_path],
            ),
            "evaluate": _Stage(
                stages.evaluate_model,
                arguments=(val_path, source_path, model_path, self.metrics_file),
                parameters={},
                reads=[val_path, files.join(source_path, GRID_FILE), model_path],
                writes=[self.metrics_file],
            ),
        }[name]

    def _bring_up_to_date(self, name: str) -> StageResult:
        stage = self._stage(name)
        receipt = self._receipt_if_intact(name)
        cache_key = {
            "parameters": stage.parameters,
            "read": fingerprint(self.spark, stage.reads),
        }
        if receipt and receipt["basis"] == cache_key:
            log.info("stage %s is up to date", name)
            return StageResult(False, receipt["report"])
        log.info("running stage %s", name)
        report = stage.action(self.spark, *stage.arguments)
        receipt = {
            "basis": cache_key,
            "written": fingerprint(self.spark, stage.writes),
            "report": report,
        }
        files.write_json(self.spark, self._receipt_file(name), receipt)
        return StageResult(True, report)

    def _receipt_file(self, name: str) -> str:
        return files.join(self.work_folder, "receipts", f"{name}.json")

    def _receipt_if_intact(self, name: str) -> dict[str, Any] | None:
        """Return the stage's receipt, or None if it is missing, corrupt or no longer matches the output fingerprint."""
        if not files.exists(self.spark, self._receipt_file(name)):
            return None
        try:
            receipt = files.read_json(self.spark, self._receipt_file(name))
        except json.JSONDecodeError:
            log.warning(
                "the receipt of stage %s was cut short, so the stage counts as unfinished",
                name,
            )
            return None
        return (
            receipt
            if receipt["written"] == fingerprint(self.spark, self._stage(name).writes)
            else None
        )
