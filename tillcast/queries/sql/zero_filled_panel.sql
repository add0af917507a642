SELECT date_block_num, shop_id, item_id, coalesce(item_cnt_month, 0) AS item_cnt_month
FROM (SELECT DISTINCT date_block_num, shop_id FROM sales)
JOIN (SELECT DISTINCT date_block_num, item_id FROM sales) USING (date_block_num)
LEFT JOIN counts USING (date_block_num, shop_id, item_id)
WHERE date_block_num BETWEEN 1 AND 34
