SELECT row_seq, sale_day, split FROM records WHERE split IN ('train', 'val')
