SELECT row_seq, coalesce(date_block_num = 34, false) AS is_last_month FROM records
