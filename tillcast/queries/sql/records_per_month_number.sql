SELECT date_block_num, count(*) AS n_records FROM records WHERE sale_day IS NOT NULL GROUP BY date_block_num
