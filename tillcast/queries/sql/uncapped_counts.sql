SELECT shop_id, item_id, date_block_num, units AS item_cnt_month FROM counts
