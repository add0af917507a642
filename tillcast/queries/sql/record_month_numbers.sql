SELECT row_seq, date_block_num FROM records WHERE sale_day IS NOT NULL
