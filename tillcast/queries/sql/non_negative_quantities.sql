SELECT row_seq, item_cnt_day FROM records WHERE item_cnt_day >= 0
