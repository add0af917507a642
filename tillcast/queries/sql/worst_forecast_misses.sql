SELECT shop_id, row_number() OVER (PARTITION BY shop_id ORDER BY abs(error) DESC, grid_id) AS miss_rank,
       grid_id, item_id, prediction, item_cnt_month
FROM last_value_errors
WHERE error <> 0
QUALIFY miss_rank <= 10
