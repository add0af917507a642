"""Item and category dimension tables."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import zero_if_null
from tillcast.operators.joins import join_lookup
from tillcast.schema import quoted


def _nullify_empty_strings(df: DataFrame) -> DataFrame:
    string_cols = (name for name, sql_type in df.dtypes if sql_type == "string")
    return df.withColumns(
        {name: F.nullif(F.col(quoted(name)), F.lit("")) for name in string_cols}
    )


def _join_dimension(df: DataFrame, dimension: DataFrame, join_key: str) -> DataFrame:
    attribute_cols = [name for name in dimension.columns if name != join_key]
    return df.join(_nullify_empty_strings(dimension), join_key).select(
        *map(quoted, df.columns + attribute_cols)
    )


@dataclass(frozen=True)
class Catalog:
    """Item and category dimensions. Key uniqueness is not enforced, and null IDs never match in joins."""

    items: DataFrame
    categories: DataFrame

    def item_info(self) -> DataFrame:
        """Join each item to all matching category rows, dropping items without a known category."""
        return _join_dimension(
            _nullify_empty_strings(self.items), self.categories, "item_category_id"
        )

    def describe(self, df: DataFrame) -> DataFrame:
        """Enrich `df` with the `item_info` columns. Unmatched items are dropped and duplicate keys fan out rows.

        The dimensions are joined one at a time because Spark knows the size of each, and can broadcast
        it if it is small enough, but can only estimate the size of their join.
        """
        return _join_dimension(
            _join_dimension(df, self.items, "item_id"),
            self.categories,
            "item_category_id",
        )

    def lowest_categories(self) -> DataFrame:
        """Return each item's minimum non-null category ID, for reports that must count an item once.

        The ID does not have to exist in the category table.
        """
        return self._lowest(self.items)

    def lowest_listed_categories(self) -> DataFrame:
        """Return each item's minimum category ID among those present in the category table."""
        return self._lowest(
            self.items.join(self.categories, "item_category_id", "left_semi")
        )

    def match_counts(self) -> DataFrame:
        """Return each item's `n_catalog_rows` and `n_matches`, the number of rows `describe` emits per input row."""
        category_counts = self.categories.groupBy("item_category_id").agg(
            F.count("*").alias("n_listings")
        )
        return (
            join_lookup(
                self.items.where(F.col("item_id").isNotNull()),
                category_counts,
                ["item_category_id"],
            )
            .groupBy("item_id")
            .agg(
                F.count("*").alias("n_catalog_rows"),
                zero_if_null(F.sum("n_listings")).alias("n_matches"),
            )
        )

    @staticmethod
    def mismatch_reason() -> Column:
        """Return the reason `describe` drops an item, or null if it is kept. Use after a left join to `match_counts`."""
        n_matches = F.col("n_matches")
        return F.when(n_matches.isNull(), "unknown_item").when(
            n_matches == 0, "unknown_category"
        )

    @staticmethod
    def _lowest(items: DataFrame) -> DataFrame:
        valid_items = items.dropna(subset=["item_id", "item_category_id"])
        return valid_items.groupBy("item_id").agg(
            F.min("item_category_id").alias("item_category_id")
        )
