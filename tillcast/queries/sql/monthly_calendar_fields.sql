SELECT shop_id, item_id, date_block_num, date_year, date_month FROM counts
