SELECT shop_id, item_id, date_block_num, item_cnt_month, date_year, date_month, item_price
FROM counts ORDER BY date_block_num, shop_id, item_id
