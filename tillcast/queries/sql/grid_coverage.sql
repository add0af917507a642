WITH history AS (SELECT * FROM sales WHERE split <> 'outside')
SELECT grid_id,
       CASE WHEN shop_id IS NULL OR item_id IS NULL THEN 'null_key'
            WHEN shop_id NOT IN (SELECT shop_id FROM history) THEN 'new_shop'
            WHEN item_id NOT IN (SELECT item_id FROM history) THEN 'new_item'
            WHEN n_months IS NULL THEN 'new_pair'
            ELSE 'known_pair'
       END AS status,
       coalesce(n_months, 0) AS months_sold, last_sale_day, coalesce(n_rows, 1) AS n_listings
FROM forecast_grid
LEFT JOIN (SELECT shop_id, item_id, count(*) AS n_rows FROM forecast_grid GROUP BY ALL) USING (shop_id, item_id)
LEFT JOIN (
    SELECT shop_id, item_id, count(DISTINCT date_block_num) AS n_months, max(sale_day) AS last_sale_day
    FROM history GROUP BY ALL
) USING (shop_id, item_id)
