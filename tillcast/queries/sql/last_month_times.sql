SELECT sale_time FROM records WHERE date_block_num = 34
