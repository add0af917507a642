SELECT row_seq, sale_time FROM records WHERE date_block_num = 34
