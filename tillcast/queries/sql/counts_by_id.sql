SELECT grid_id, coalesce(item_cnt_month, 0) AS item_cnt_month
FROM forecast_grid LEFT JOIN shop_mean_scores USING (shop_id, item_id)
