SELECT grid_id, coalesce(item_cnt_month, 0) AS item_cnt_month
FROM forecast_grid LEFT JOIN (FROM counts WHERE date_block_num = 34) USING (shop_id, item_id)
