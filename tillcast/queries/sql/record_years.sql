SELECT row_seq, year(sale_day) AS date_year FROM records WHERE sale_day IS NOT NULL
