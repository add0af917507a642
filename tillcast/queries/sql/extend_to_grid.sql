WITH shop_means AS (
    SELECT shop_id, avg(item_cnt_month) AS prediction FROM features
    WHERE split = 'train' AND date_block_num < 33 GROUP BY shop_id
)
SELECT grid_id, shop_id, item_id, 33::BIGINT AS date_block_num, 2015::BIGINT AS date_year, 9::BIGINT AS date_month,
       item_price, item_category_id,
       coalesce(item_cnt_month, 0) AS item_cnt_month, coalesce(prediction, 0) AS prediction
FROM forecast_grid
LEFT JOIN (FROM features LEFT JOIN shop_means USING (shop_id) WHERE date_block_num = 33) USING (shop_id, item_id)
