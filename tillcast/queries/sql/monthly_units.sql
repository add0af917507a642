SELECT shop_id, item_id, date_block_num, units FROM counts
