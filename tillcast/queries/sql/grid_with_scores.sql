SELECT shop_id, item_id, grid_id, item_cnt_month, prediction
FROM forecast_grid LEFT JOIN shop_mean_scores USING (shop_id, item_id)
