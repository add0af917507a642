SELECT grid_id, coalesce(item_cnt_day, 0) AS item_cnt_day
FROM forecast_grid LEFT JOIN (FROM last_of_month WHERE date_block_num = 34) USING (shop_id, item_id)
