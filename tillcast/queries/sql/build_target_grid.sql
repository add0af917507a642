SELECT row_number() OVER (ORDER BY item_id, shop_id) - 1 AS grid_id, shop_id, item_id
FROM (SELECT DISTINCT date_block_num, shop_id FROM sales)
JOIN (SELECT DISTINCT date_block_num, item_id FROM sales) USING (date_block_num)
WHERE date_block_num = 34
