"""Pipeline stages from raw sales to an evaluated model: split, prepare, train and evaluate.

Each stage can run independently on the persisted output of the previous one. A rerun overwrites the stage's
own output, and each stage returns a short report of what it wrote and what it quarantined.
"""

import logging
from collections.abc import Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillcast import files
from tillcast.files import Location
from tillcast.functions.columns import compute_once, unique_column_name
from tillcast.functions.dates import SALE_DAY_FORMATS, parse_date
from tillcast.models.diagnostics import compute_staged_errors
from tillcast.models.examples import (
    LABEL_COL,
    to_examples,
    get_incomplete_rows,
    drop_name_columns,
)
from tillcast.models.fitting import fit_boosted_trees
from tillcast.models.forecaster import Forecaster
from tillcast.models.settings import STANDARD_SETTINGS, BoostingSettings
from tillcast.operators.evaluation import grid_metrics
from tillcast.operators.monthly import monthly_features
from tillcast.operators.sales import (
    OUTSIDE,
    UNREADABLE,
    get_split_name,
    filter_valid_sales,
    nullify_non_finite,
)
from tillcast.operators.till_dates import has_time_of_day, with_inferred_days
from tillcast.parallel import run_concurrently
from tillcast.periods import Windows, train_val_windows
from tillcast.scratch import materialize
from tillcast.sources.readers import (
    apply_sales_schema,
    is_parquet,
    read_raw_table,
    read_catalog,
    read_features,
    read_grid,
    read_sales,
)
from tillcast.sources.writers import (
    get_partition_path,
    write_empty_folder,
    write_partitioned,
    write_table,
)

log = logging.getLogger(__name__)

Report = dict[str, Any]

# `split_with_inferred_dates` writes every row not assigned to a window to this split, including TIMED rows.
QUARANTINE = "set_aside"
TIMED = "timed"


def get_split_folder(output_folder: Location, split: str) -> str:
    """Return the partition path where a split stage writes one window's rows or the quarantined rows."""
    return get_partition_path(output_folder, "split", split)


def _require_parseable_date(
    raw_df: DataFrame, has_parseable_date: bool, location: Location
) -> None:
    """Raise if a non-empty input has no parseable date, before any existing output is overwritten."""
    if not has_parseable_date and (sample_rows := raw_df.select("sale_date").head(3)):
        raise ValueError(
            f"no date in {location} is readable; they look like {[text for (text,) in sample_rows]}"
        )


def _with_iso_dates(df: DataFrame, day_col: str, headers: Sequence[str]) -> DataFrame:
    """Replace `sale_date` with `day_col` where it is not null, and restore the leading columns' `headers`."""
    df = df.withColumn(
        "sale_date", F.coalesce(F.col(day_col).cast("string"), "sale_date")
    ).drop(day_col)
    return df.toDF(*headers, *df.columns[len(headers) :])


def split_sales(
    spark: SparkSession,
    sales_location: Location,
    output_folder: Location,
    windows: Windows,
    day_formats: Sequence[str] = SALE_DAY_FORMATS,
    file_format: str = "csv",
    multiline: bool = False,
) -> Report:
    """Write the raw sales partitioned by date window, in a single pass and without a shuffle.

    Dates are normalized to yyyy-MM-dd, and every column keeps its original header. Records whose date matches none of
    the `day_formats` are quarantined with their raw date string; if that is every record, a ValueError is raised.
    Returns the row counts for each window, OUTSIDE and UNREADABLE. `multiline` allows line breaks in quoted fields,
    but limits parallelism to one task per file.
    """
    source_df = read_raw_table(spark, sales_location, multiline)
    observation = Observation()
    raw_df = nullify_non_finite(apply_sales_schema(source_df))
    parsed_date = parse_date("sale_date", day_formats)
    _require_parseable_date(
        raw_df, not raw_df.where(parsed_date.isNotNull()).isEmpty(), sales_location
    )
    day_col = unique_column_name(source_df, "sale_day")
    split_col = unique_column_name(source_df, "split")
    df = (
        raw_df.withColumn(day_col, compute_once(parsed_date))
        .withColumn(split_col, get_split_name(F.col(day_col), windows))
        .observe(
            observation,
            *(
                F.count_if(F.col(split_col) == name).alias(name)
                for name in (*windows, OUTSIDE, UNREADABLE)
            ),
        )
        .where(F.col(split_col) != OUTSIDE)
    )
    df = _with_iso_dates(df, day_col, source_df.columns)
    write_partitioned(
        df,
        output_folder,
        split_col,
        file_format,
        expected=[*windows, UNREADABLE],
        shown_as="split",
    )
    log.info("split %s into %s", sales_location, observation.get)
    return observation.get


def split_with_inferred_dates(
    spark: SparkSession,
    sales_location: Location,
    output_folder: Location,
    windows: Windows,
    till: str = "till_id",
    file_format: str = "csv",
    multiline: bool = False,
) -> Report:
    """Split sales like `split_sales`, but infer the date format per `till` using `with_inferred_days`.

    UNREADABLE, TIMED and OUTSIDE rows are written to the QUARANTINE split with their raw date string and with
    `sale_day` and `reason` columns appended. Returns the row counts per window and per quarantine reason.
    """
    source_df = read_raw_table(spark, sales_location, multiline)
    observation = Observation()
    if till not in source_df.columns:
        raise ValueError(
            f"{sales_location} has no column {till} to infer the order of day and month by"
        )
    raw_df = nullify_non_finite(apply_sales_schema(source_df))
    day_col, reason_col, split_col, valid_col = (
        unique_column_name(source_df, name)
        for name in ("sale_day", "reason", "split", "is_kept")
    )
    outcome = F.when(F.col(day_col).isNotNull() & has_time_of_day(), TIMED).otherwise(
        get_split_name(F.col(day_col), windows)
    )
    count_exprs = (
        F.count_if(F.col(reason_col) == name).alias(name)
        for name in (*windows, OUTSIDE, TIMED, UNREADABLE)
    )
    df = (
        with_inferred_days(raw_df, till, day_col)
        .withColumn(reason_col, outcome)
        .observe(observation, *count_exprs)
    )
    df = materialize(
        df.withColumn(valid_col, F.col(reason_col).isin(*windows)), divided_by=valid_col
    )
    _require_parseable_date(
        df, sum(observation.get.values()) > observation.get[UNREADABLE], sales_location
    )

    valid_df = _with_iso_dates(
        df.where(valid_col).drop(valid_col).withColumnRenamed(reason_col, split_col),
        day_col,
        source_df.columns,
    )
    write_partitioned(
        valid_df,
        output_folder,
        split_col,
        file_format,
        expected=list(windows),
        shown_as="split",
    )
    quarantined_df = (
        df.where(~F.col(valid_col))
        .drop(valid_col)
        .toDF(*source_df.columns, day_col, reason_col)
    )
    write_table(
        quarantined_df, get_split_folder(output_folder, QUARANTINE), file_format
    )
    log.info("split %s into %s", sales_location, observation.get)
    return observation.get


def split_train_val(
    spark: SparkSession,
    sales_location: Location,
    output_folder: Location,
    train_start: date | str,
    train_end: date | str,
    val_end: date | str,
    day_formats: Sequence[str] = SALE_DAY_FORMATS,
    infer_dates_by: str | None = None,
    multiline: bool = False,
) -> Report:
    """Split raw sales into 'train', [train_start, train_end), and 'val', [train_end, val_end).

    Dates are parsed strictly with `day_formats`, unless `infer_dates_by` names a till column to infer formats by.
    """
    common_args = (
        spark,
        sales_location,
        output_folder,
        train_val_windows(train_start, train_end, val_end),
    )
    if infer_dates_by:
        return split_with_inferred_dates(
            *common_args, infer_dates_by, multiline=multiline
        )
    return split_sales(*common_args, day_formats, multiline=multiline)


def prepare_splits(
    spark: SparkSession,
    train_folder: Location,
    val_folder: Location,
    source_folder: Location,
    output_folder: Location,
    file_format: str = "csv",
    multiline: bool = False,
) -> Report:
    """Write the monthly features of both splits to 'train' and 'val' in the output folder.

    'test' is left empty because the forecast month has no sales to aggregate; `forecasts.prepare_test_folder`
    populates it from the grid. Returns the feature row count per split.
    """
    catalog = read_catalog(spark, source_folder)
    sales_folders = {"train": train_folder, "val": val_folder}

    def prepare_split(split: str) -> tuple[str, int]:
        features_df = monthly_features(
            filter_valid_sales(read_sales(spark, sales_folders[split], multiline)),
            catalog,
        )
        return split, write_table(
            features_df, files.join(output_folder, split), file_format
        )

    write_empty_folder(spark, files.join(output_folder, "test"))
    report = dict(run_concurrently(spark, prepare_split, sales_folders))
    log.info("prepared feature rows: %s", report)
    return report


def load_examples(
    spark: SparkSession, prepared_folder: Location, set_aside_folder: Location
) -> tuple[DataFrame, int]:
    """The examples in a prepared folder, and the number of rows that were set aside for a missing input."""
    features_df = read_features(spark, prepared_folder)
    if LABEL_COL not in features_df.columns:
        raise ValueError(
            f"{prepared_folder} has no {LABEL_COL}, so it can be scored but not learned from or measured"
        )
    numeric_df = drop_name_columns(features_df)
    if not is_parquet(spark, prepared_folder):
        numeric_df = materialize(numeric_df)
    n_quarantined = write_table(get_incomplete_rows(numeric_df), set_aside_folder)
    log.info(
        "set aside %d rows of %s in %s",
        n_quarantined,
        prepared_folder,
        set_aside_folder,
    )
    return to_examples(numeric_df), n_quarantined


def train_model(
    spark: SparkSession,
    train_folder: Location,
    model_location: Location,
    settings: BoostingSettings = STANDARD_SETTINGS,
) -> Report:
    """Fit and save a boosted tree model on a prepared folder. Returns the model card, including its settings."""
    examples_df, n_quarantined = load_examples(
        spark, train_folder, files.join(model_location, "set_aside")
    )
    model = fit_boosted_trees(examples_df, settings)
    model.save(spark, model_location)
    if settings.verbose:
        for n_trees, error in enumerate(compute_staged_errors(model, examples_df)):
            log.info("tree %d: training loss %.6g", n_trees, error)
    return model.card() | {"n_set_aside": n_quarantined}


def evaluate_model(
    spark: SparkSession,
    val_folder: Location,
    grid_folder: Location,
    model_location: Location,
    metrics_file: Location,
) -> Report:
    """Score a prepared folder with a saved model, without clipping, and write the grid RMSE as JSON.

    See `grid_metrics` for the metric's definition and limitations. Rows with a missing feature are
    quarantined next to the metrics file.
    """
    model = Forecaster.load(spark, model_location)
    examples_df, n_quarantined = load_examples(
        spark, val_folder, str(metrics_file).removesuffix(".json") + "_set_aside"
    )
    metrics_row = grid_metrics(
        read_grid(spark, grid_folder), model.score(examples_df), model.mean_label
    ).first()
    metrics = metrics_row.asDict() | {
        "n_set_aside": n_quarantined,
        "model_id": model.model_id,
    }
    files.write_json(spark, metrics_file, metrics)
    log.info("metrics: %s", metrics)
    return metrics
