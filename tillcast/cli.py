"""Command-line interface: `python -m tillcast COMMAND ...`. Each command prints its report as JSON."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from tillcast.functions.dates import SALE_DAY_FORMATS
from tillcast.models.settings import STANDARD_SETTINGS, BoostingSettings
from tillcast.periods import (
    LAST_FULL_MONTH,
    THREE_WAY,
    TRAIN_VAL,
    Period,
    Windows,
    train_val_windows,
)
from tillcast.plans import forecasts, stages
from tillcast.plans.model_store import ModelStore
from tillcast.plans.workflow import STAGES, Workflow
from tillcast.session import build_session
from tillcast.sources.writers import FILE_FORMATS

# Keys of the parameter file's `split` section, in chronological order.
SPLIT_KEYS = ("train_start_date", "train_end_date", "val_end_date")


class Parameters(NamedTuple):
    windows: Windows = TRAIN_VAL
    settings: BoostingSettings = STANDARD_SETTINGS


def read_parameters(file: str) -> Parameters:
    """Read the `split` and `train` sections of a local JSON or YAML file, using defaults for a missing section."""
    text = Path(file).read_text(encoding="utf-8")
    if file.endswith(".json"):
        config = json.loads(text)
    else:
        try:
            import yaml
        except ImportError as error:
            raise SystemExit(
                "reading YAML needs PyYAML; install it or give the parameters as JSON"
            ) from error
        config = yaml.safe_load(text) or {}
    return Parameters(
        (
            train_val_windows(*(config["split"][key] for key in SPLIT_KEYS))
            if "split" in config
            else TRAIN_VAL
        ),
        (
            BoostingSettings.from_mapping(config["train"] or {})
            if "train" in config
            else STANDARD_SETTINGS
        ),
    )


def calendar_month(text: str) -> Period:
    """Parse a yyyy-MM string into a one-month period."""
    month_start = date.fromisoformat(f"{text}-01")
    return Period.month(month_start.year, month_start.month)


def _run(spark: SparkSession, args: Namespace) -> Any:
    """Bring all stages up to date, skipping those that are."""
    io_options = args.day_formats, args.format, args.infer_dates_by, args.multiline
    workflow = Workflow(
        spark, args.source_folder, args.work_folder, *args.params, *io_options
    )
    return {
        stage: result._asdict() for stage, result in workflow.run(args.until).items()
    }


def _split(spark: SparkSession, args: Namespace) -> Any:
    """Split raw sales by date."""
    common_args = (
        spark,
        args.sales,
        args.output_folder,
        THREE_WAY if args.three_way else args.params.windows,
    )
    if args.infer_dates_by:
        return stages.split_with_inferred_dates(
            *common_args, args.infer_dates_by, args.format, args.multiline
        )
    return stages.split_sales(
        *common_args, args.day_formats, args.format, args.multiline
    )


def _prepare(spark: SparkSession, args: Namespace) -> Any:
    """Roll two splits up to monthly features."""
    folders = (
        args.train_folder,
        args.val_folder,
        args.source_folder,
        args.output_folder,
    )
    return stages.prepare_splits(spark, *folders, args.format, args.multiline)


def _train(spark: SparkSession, args: Namespace) -> Any:
    """Fit and save the model."""
    return stages.train_model(
        spark, args.train_folder, args.model, args.params.settings
    )


def _evaluate(spark: SparkSession, args: Namespace) -> Any:
    """Record a saved model's RMSE over the grid."""
    return stages.evaluate_model(
        spark, args.val_folder, args.source_folder, args.model, args.metrics_file
    )


def _retrain(spark: SparkSession, args: Namespace) -> Any:
    """Store a new version of the model, and make it live if it beats the live one."""
    folders = (args.train_folder, args.val_folder, args.source_folder)
    return ModelStore(spark, args.store).retrain(*folders, args.params.settings)


def _restore(spark: SparkSession, args: Namespace) -> Any:
    """Make an earlier version of the model live again."""
    return ModelStore(spark, args.store).restore(args.version)


def _forecast(spark: SparkSession, args: Namespace) -> Any:
    """Fit 100 trees and submit their clipped scores for the validation month."""
    folders = (
        args.train_folder,
        args.val_folder,
        args.source_folder,
        args.output_folder,
    )
    _, metrics = forecasts.fit_and_submit(spark, *folders)
    return metrics


def _last_value(spark: SparkSession, args: Namespace) -> Any:
    """Submit each grid pair's last daily quantity of a month."""
    return forecasts.submit_last_values(
        spark, args.source_folder, args.output_folder, args.month, args.multiline
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "tillcast", description="Retail sales forecasting on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, *path_args: str, has_parameters: bool = False
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        if has_parameters:
            subparser.add_argument(
                "--params",
                type=read_parameters,
                default=Parameters(),
                help="a JSON or YAML file",
            )
        return subparser

    run = add_command("run", _run, "source_folder", "work_folder", has_parameters=True)
    run.add_argument(
        "--until", choices=STAGES, default=STAGES[-1], help="the last stage to run"
    )
    split = add_command("split", _split, "sales", "output_folder", has_parameters=True)
    split.add_argument(
        "--three-way",
        action="store_true",
        help="hold out the last two full months instead",
    )
    prepare = add_command(
        "prepare",
        _prepare,
        "train_folder",
        "val_folder",
        "source_folder",
        "output_folder",
    )
    for subparser in (run, split, prepare):
        subparser.add_argument(
            "--format",
            choices=FILE_FORMATS,
            default="csv",
            help="of the splits and the features",
        )
    for group in (
        run.add_mutually_exclusive_group(),
        split.add_mutually_exclusive_group(),
    ):
        group.add_argument(
            "--day-formats",
            nargs="+",
            default=SALE_DAY_FORMATS,
            help="such as yyyy/MM/dd",
        )
        group.add_argument(
            "--infer-dates-by",
            metavar="COLUMN",
            help="infer the format for each till in this column",
        )
    add_command("train", _train, "train_folder", "model", has_parameters=True)
    add_command(
        "evaluate", _evaluate, "val_folder", "source_folder", "model", "metrics_file"
    )
    add_command(
        "retrain",
        _retrain,
        "train_folder",
        "val_folder",
        "source_folder",
        "store",
        has_parameters=True,
    )
    add_command("restore", _restore, "store").add_argument("version", type=int)
    add_command(
        "forecast",
        _forecast,
        "train_folder",
        "val_folder",
        "source_folder",
        "output_folder",
    )
    last_value = add_command(
        "last-value", _last_value, "source_folder", "output_folder"
    )
    last_value.add_argument(
        "--month", type=calendar_month, default=LAST_FULL_MONTH, help="as yyyy-MM"
    )
    for subparser in (run, split, prepare, last_value):
        subparser.add_argument(
            "--multiline",
            action="store_true",
            help="allow line breaks in quoted fields of the sales",
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, creating a SparkSession if none is provided."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillcast").setLevel(logging.INFO)
    print(json.dumps(args.action(spark or build_session(), args), indent=2))
