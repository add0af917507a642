SELECT row_seq, true AS is_last_month FROM records WHERE date_block_num = 34
