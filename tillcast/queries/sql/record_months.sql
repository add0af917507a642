SELECT row_seq, month(sale_day) AS date_month FROM records WHERE sale_day IS NOT NULL
