SELECT row_seq, sale_day, split FROM records
