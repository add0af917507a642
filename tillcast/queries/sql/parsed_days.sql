SELECT row_seq, sale_day FROM records
