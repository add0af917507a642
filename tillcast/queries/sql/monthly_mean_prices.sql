SELECT shop_id, item_id, date_block_num, item_price FROM counts
