"""Tests for the physical plan properties required to run at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tillcast.operators.joins import join_lookup
from tillcast.queries import audits, baselines, features, reports
from tillcast.queries.warehouse import Warehouse
from tillcast.schema import MONTH_COL, PAIR_KEYS
from tillcast.sources.uploads import parse_uploads


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        features.monthly_features,
        features.latest_record_per_pair,
        features.lagged_monthly_counts,
        features.parse_free_form_dates,
        features.build_target_grid,
        features.zero_filled_panel,
        audits.grid_coverage,
        audits.infer_upload_schemas,
        audits.price_outliers,
        audits.sales_row_accounting,
        baselines.baseline_backtest,
        baselines.forecast_error_breakdown,
        baselines.worst_forecast_misses,
        reports.sales_rollup,
        reports.top_items_by_category,
    ],
)
def test_plan_has_no_forced_broadcast_cartesian_product_single_partition_or_udf(
    spark, small_tables, configure, plan_of, query
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not re.findall(
        "Broadcast|Cartesian|SinglePartition|Python|Pandas",
        plan_of(query(spark, small_tables)),
    )


def test_monthly_features_shuffle_once_and_prune_columns(spark, small_tables, plan_of):
    plan = plan_of(features.monthly_features(spark, small_tables))
    assert plan.count("Exchange hashpartitioning") == 1 and "partial_sum" in plan
    assert "GreaterThan(item_cnt_day,0.0)" in plan and "loaded_at" not in plan


def test_month_filter_is_pushed_down_and_dates_are_parsed_once(
    spark, small_tables, plan_of
):
    plan = plan_of(features.october_sale_dates(spark, small_tables))
    assert (
        "GreaterThanOrEqual(sale_date,2015-10-01)" in plan
        and "StringEndsWith(sale_date,.10.2015)" in plan
    )
    assert plan.count("concat_ws") == 1


def test_top_n_limit_is_applied_before_shuffle(spark, small_tables, plan_of):
    assert re.search(
        "WindowGroupLimit.*Partial",
        plan_of(baselines.worst_forecast_misses(spark, small_tables)),
    )


@pytest.mark.parametrize("hot_id", [0, None])
def test_hot_join_key_triggers_skew_join_optimization(
    spark, small_tables, configure, plan_of, hot_id
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    join_key = F.when(F.col("id") % 3 == 0, hot_id).otherwise(F.col("id") % 2000)
    skewed_df = spark.range(0, 60_000, numPartitions=8).select(
        F.xxhash64("id"), *(join_key.alias(name) for name in PAIR_KEYS)
    )
    joined_df = join_lookup(
        skewed_df,
        Warehouse(spark, small_tables).sales().groupBy(*PAIR_KEYS).count(),
        PAIR_KEYS,
    )
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize(
    "query", [features.build_target_grid, features.zero_filled_panel]
)
def test_shop_item_pairs_for_one_month_are_spread_across_partitions(
    spark, medium_tables, configure, query
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    pairs_pdf = (
        query(spark, medium_tables)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    pairs_pdf = (
        pairs_pdf[pairs_pdf[MONTH_COL] == 34] if MONTH_COL in pairs_pdf else pairs_pdf
    )
    assert pairs_pdf.task.value_counts().max() < 0.45 * len(pairs_pdf)


def test_single_large_upload_is_parsed_in_parallel(spark):
    csv_text = (
        "date,shop_id,item_id,item_price,item_cnt_day"
        + "\n2015-10-02,1,2,3.5,4" * 20_000
    )
    parsed_df = parse_uploads(
        spark.range(1).select(
            F.col("id").alias("upload_id"), F.lit(csv_text).alias("csv_text")
        )
    )
    partition_sizes = [
        row["count"]
        for row in parsed_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 20_000 and len(partition_sizes) > 1
