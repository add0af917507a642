SELECT shop_id, item_id, grid_id, sale_time, row_seq, item_cnt_day
FROM forecast_grid LEFT JOIN (FROM last_of_month WHERE date_block_num = 34) USING (shop_id, item_id)
