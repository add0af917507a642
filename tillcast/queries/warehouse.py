"""Access to the warehouse tables and the derived DataFrames that most queries build on."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillcast import files, schema
from tillcast.models.examples import to_examples
from tillcast.operators.catalog import Catalog
from tillcast.operators.monthly import (
    aggregate_monthly_counts,
    monthly_features,
    get_period_counts,
)
from tillcast.operators.sales import filter_valid_sales
from tillcast.periods import Period
from tillcast.scratch import materialize


@dataclass(frozen=True)
class Warehouse:
    """A folder of tables stored as NAME.parquet. Schemas are explicit, so opening a table triggers no Spark job."""

    spark: SparkSession
    folder: files.Location

    def raw_sales(self) -> DataFrame:
        return self._read("daily_sales", schema.SALES_SCHEMA)

    def till_records(self) -> DataFrame:
        return self._read("till_records", schema.TILL_RECORDS_SCHEMA)

    def catalog(self) -> Catalog:
        return Catalog(
            self._read("catalog_items", schema.ITEMS_SCHEMA),
            self._read("item_categories", schema.CATEGORIES_SCHEMA),
        )

    def grid(self) -> DataFrame:
        return self._read("forecast_grid", schema.GRID_SCHEMA)

    def uploads(self) -> DataFrame:
        return self._read("sales_uploads", schema.UPLOADS_SCHEMA)

    def sales(self, period: Period | None = None) -> DataFrame:
        return filter_valid_sales(self.raw_sales(), period)

    def counts(self, period: Period | None = None) -> DataFrame:
        return aggregate_monthly_counts(self.sales(period))

    def features(self, period: Period | None = None) -> DataFrame:
        return monthly_features(self.sales(period), self.catalog())

    def examples(self, period: Period, counts_df: DataFrame | None = None) -> DataFrame:
        """Return the period's examples, materialized because fitting and scoring read them several times.

        Pass a precomputed `counts_df` covering the period to avoid a scan of the sales table.
        """
        if counts_df is None:
            return materialize(to_examples(self.features(period)))
        return materialize(
            to_examples(
                self.catalog().describe(
                    get_period_counts(self.raw_sales(), period, counts_df)
                )
            )
        )

    def _read(self, table_name: str, table_schema: schema.TableSchema) -> DataFrame:
        return self.spark.read.schema(schema.to_ddl(table_schema)).parquet(
            files.join(self.folder, f"{table_name}.parquet")
        )
