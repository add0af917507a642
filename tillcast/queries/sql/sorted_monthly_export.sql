SELECT row_number() OVER (ORDER BY date_block_num, shop_id, item_id) AS row_no,
       date_block_num, shop_id, item_id, item_cnt_month, item_price
FROM counts
