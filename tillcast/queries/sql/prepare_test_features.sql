WITH priced AS (SELECT * FROM sales WHERE split <> 'outside' AND item_price IS NOT NULL),
by_pair AS (
    SELECT shop_id, item_id, avg(item_price) AS pair_price FROM priced GROUP BY shop_id, item_id, date_block_num
    QUALIFY date_block_num = max(date_block_num) OVER (PARTITION BY shop_id, item_id)
),
by_item AS (
    SELECT item_id, avg(item_price) AS any_shop_price FROM priced GROUP BY item_id, date_block_num
    QUALIFY date_block_num = max(date_block_num) OVER (PARTITION BY item_id)
)
SELECT grid_id, shop_id, item_id, 35::BIGINT AS date_block_num, 2015::BIGINT AS date_year, 11::BIGINT AS date_month,
       coalesce(pair_price, any_shop_price) AS item_price,
       CASE WHEN pair_price IS NOT NULL THEN 'pair' WHEN any_shop_price IS NOT NULL THEN 'item' ELSE 'none' END
           AS price_source,
       item_category_id
FROM forecast_grid
LEFT JOIN by_pair USING (shop_id, item_id)
LEFT JOIN by_item USING (item_id)
LEFT JOIN (SELECT item_id, min(item_category_id) AS item_category_id FROM described_items GROUP BY item_id)
    USING (item_id)
