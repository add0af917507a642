SELECT shop_id, item_id, sale_time, row_seq, item_cnt_day FROM last_of_month WHERE date_block_num = 34
