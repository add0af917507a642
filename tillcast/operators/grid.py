"""Transformations that build the target grid and join monthly values to it."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.dates import month_of_index, year_of_index
from tillcast.functions.numbers import zero_if_null, sum_columns
from tillcast.operators.catalog import Catalog
from tillcast.operators.joins import join_lookup, repartition_for_fanout
from tillcast.operators.monthly import mean_price, aggregate_monthly_totals
from tillcast.operators.ordering import with_row_numbers
from tillcast.operators.sales import has_pair
from tillcast.periods import Period
from tillcast.schema import COUNT_COL, MONTH_COL, PAIR_KEYS, PAIR_MONTH_KEYS
from tillcast.scratch import materialize

# To cross join shops and items, shops are batched into arrays (tiles) of about this size. Each item is
# joined to every tile and the arrays are exploded afterwards, which avoids shuffling the resulting pairs.
SHOPS_PER_TILE = 256
_SALTS_PER_PARTITION = 8


def count_grid_rows_per_pair(grid: DataFrame) -> DataFrame:
    """Count the grid rows per shop-item pair as `n_listings`, excluding null keys."""
    return (
        grid.where(has_pair()).groupBy(*PAIR_KEYS).agg(F.count("*").alias("n_listings"))
    )


def join_to_grid(
    grid: DataFrame, pair_values: DataFrame, *value_cols: str
) -> DataFrame:
    """Left join `value_cols` to the grid by shop-item pair, filling nulls with 0.

    Pairs not in the grid are dropped, and duplicate pairs in `pair_values` fan out their grid rows.
    """
    return join_lookup(
        grid, pair_values.select(*PAIR_KEYS, *value_cols), PAIR_KEYS
    ).withColumns({name: zero_if_null(name) for name in value_cols})


def with_month_columns(df: DataFrame, month: Period) -> DataFrame:
    """Set the month index, year and month columns of every row from the start of `month`."""
    month_index = F.lit(month.months[0]).cast("bigint")
    return df.withColumns(
        {
            MONTH_COL: month_index,
            "date_year": year_of_index(month_index),
            "date_month": month_of_index(month_index),
        }
    )


def extend_to_grid(grid: DataFrame, scored: DataFrame, month: Period) -> DataFrame:
    """Left join a month's scored features to the grid. Only counts and predictions are zero-filled."""
    extended = join_lookup(grid, scored, PAIR_KEYS).withColumns(
        {name: zero_if_null(name) for name in (COUNT_COL, "prediction")}
    )
    return with_month_columns(extended, month)


def _replicate_per_tile(df: DataFrame, n_tiles: int) -> DataFrame:
    return df.withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(n_tiles - 1))))


def _salted_join_tiles(
    item_tiles: DataFrame, shop_tiles: DataFrame, *keys: str
) -> DataFrame:
    """Join items to their shop tiles. The join key is salted to avoid skew, since there may be only one tile."""
    n_salts = _SALTS_PER_PARTITION * int(
        item_tiles.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted_tiles = shop_tiles.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    item_tiles = item_tiles.withColumn("copy", F.pmod(F.hash("item_id"), n_salts))
    return repartition_for_fanout(item_tiles, *keys, "copy").join(
        repartition_for_fanout(salted_tiles, *keys, "copy"), [*keys, "copy"]
    )


def build_grid(sales: DataFrame, shops_per_tile: int = SHOPS_PER_TILE) -> DataFrame:
    """Build the Cartesian product of the shops and items in `sales`, with a 0-based `grid_id` ordered by item, then shop."""
    pairs = materialize(sales.select(*PAIR_KEYS).distinct())
    shops = with_row_numbers(
        pairs.select("shop_id").distinct().orderBy("shop_id"), "shop_no"
    )
    items = with_row_numbers(
        pairs.select("item_id").distinct().orderBy("item_id"), "item_no"
    )
    n_shops = shops.count()
    tile_id = F.floor(F.col("shop_no") / shops_per_tile).cast("int").alias("tile")
    shop_tiles = materialize(
        shops.groupBy(tile_id).agg(
            F.collect_list(F.struct("shop_no", "shop_id")).alias("shops")
        )
    )
    item_tiles = _replicate_per_tile(items, max(1, math.ceil(n_shops / shops_per_tile)))
    return (
        _salted_join_tiles(item_tiles, shop_tiles, "tile")
        .select("item_no", "item_id", F.inline("shops"))
        .select(
            (F.col("item_no") * n_shops + F.col("shop_no")).alias("grid_id"), *PAIR_KEYS
        )
    )


def build_zero_filled_panel(
    counts: DataFrame, shops_per_tile: int = SHOPS_PER_TILE
) -> DataFrame:
    """Add a zero-count row for each missing pair whose shop and item both had sales in that month."""
    counts = materialize(counts.select(MONTH_COL, *PAIR_KEYS, COUNT_COL))
    active_shops = materialize(counts.select(MONTH_COL, "shop_id").distinct())
    n_tiles = max(
        1, math.ceil(active_shops.select("shop_id").distinct().count() / shops_per_tile)
    )
    tile_id = F.pmod(F.hash("shop_id"), n_tiles).alias("tile")

    shop_tiles = active_shops.groupBy(MONTH_COL, tile_id).agg(
        F.collect_list("shop_id").alias("shops")
    )
    shops_with_sales = counts.groupBy(MONTH_COL, "item_id", tile_id).agg(
        F.collect_list("shop_id").alias("sellers")
    )
    join_keys = (MONTH_COL, "item_id", "tile")
    item_tiles = _replicate_per_tile(
        counts.select(MONTH_COL, "item_id").distinct(), n_tiles
    ).join(shops_with_sales, list(join_keys), "left")
    shops_without_sales = F.coalesce(F.array_except("shops", "sellers"), "shops")
    missing_pairs = _salted_join_tiles(
        item_tiles, shop_tiles, MONTH_COL, "tile"
    ).select(MONTH_COL, F.explode(shops_without_sales).alias("shop_id"), "item_id")
    return counts.unionByName(missing_pairs.withColumn(COUNT_COL, F.lit(0.0)))


def build_future_features(
    grid: DataFrame, sales: DataFrame, catalog: Catalog, month: Period
) -> DataFrame:
    """Build features for every grid row in a future month, using only prior sales.

    The price is the pair's mean in its latest month with priced sales (`price_source` 'pair'), falling back
    to the item's mean across all shops in its latest such month ('item'), and then to null ('none').
    """
    prior_sales = sales.where(
        Period.before(month.start).contains(F.col("sale_day"))
    ).dropna(subset=["item_price"])
    price_cols = ("price_sum", "n_prices")
    totals = materialize(
        aggregate_monthly_totals(prior_sales).select(*PAIR_MONTH_KEYS, *price_cols)
    )
    latest_price = F.max_by(mean_price(), MONTH_COL)
    pair_prices = totals.groupBy(*PAIR_KEYS).agg(latest_price.alias("pair_price"))
    item_prices = (
        totals.groupBy("item_id", MONTH_COL)
        .agg(*sum_columns(price_cols))
        .groupBy("item_id")
        .agg(latest_price.alias("price"))
    )
    item_features = item_prices.join(
        catalog.lowest_listed_categories(), "item_id", "full"
    )
    price_source = (
        F.when(F.col("pair_price").isNotNull(), "pair")
        .when(F.col("price").isNotNull(), "item")
        .otherwise("none")
    )
    return with_month_columns(
        join_lookup(
            join_lookup(grid, pair_prices, PAIR_KEYS), item_features, ["item_id"]
        ),
        month,
    ).select(
        "grid_id",
        *PAIR_MONTH_KEYS,
        "date_year",
        "date_month",
        F.coalesce("pair_price", "price").alias("item_price"),
        price_source.alias("price_source"),
        "item_category_id",
    )
