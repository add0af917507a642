SELECT c.shop_id, c.item_id, c.date_block_num, c.item_cnt_month,
       coalesce(max(e.item_cnt_month) FILTER (e.date_block_num = c.date_block_num - 1), 0) AS lag_1,
       coalesce(max(e.item_cnt_month) FILTER (e.date_block_num = c.date_block_num - 2), 0) AS lag_2,
       coalesce(max(e.item_cnt_month) FILTER (e.date_block_num = c.date_block_num - 3), 0) AS lag_3,
       coalesce(max(e.item_cnt_month) FILTER (e.date_block_num = c.date_block_num - 12), 0) AS lag_12,
       min(c.date_block_num - e.date_block_num) AS months_since_sale
FROM counts c
LEFT JOIN counts e ON e.shop_id = c.shop_id AND e.item_id = c.item_id AND e.date_block_num < c.date_block_num
GROUP BY ALL
