"""Queries that compute exact or approximate aggregates over the full sales history."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.files import Location
from tillcast.operators import reports, sketches
from tillcast.queries.warehouse import Warehouse


def sales_rollup(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Roll up units and revenue by month, shop and category, with subtotals."""
    warehouse = Warehouse(spark, data_dir)
    return reports.sales_rollup(warehouse.sales(), warehouse.catalog())


def top_items_by_category(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the five best-selling items per category and month."""
    warehouse = Warehouse(spark, data_dir)
    return reports.top_items_by_category(warehouse.sales(), warehouse.catalog())


def approx_monthly_cardinality(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of sold items and pairs, to size grids before building them."""
    return sketches.estimate_monthly_cardinality(Warehouse(spark, data_dir).sales())


def approx_price_quantiles(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Estimate the price quantiles of each category."""
    warehouse = Warehouse(spark, data_dir)
    return sketches.compute_price_quantiles(warehouse.sales(), warehouse.catalog())


def approx_monthly_total_quantiles(
    spark: SparkSession, data_dir: Location
) -> DataFrame:
    """Estimate the upper quantiles of the uncapped monthly totals, to show where the cap falls in the distribution."""
    return sketches.estimate_monthly_total_quantiles(Warehouse(spark, data_dir).sales())


def approx_best_sellers(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Estimate the most frequently sold items over the full sales history."""
    return sketches.find_best_sellers(Warehouse(spark, data_dir).sales())
