SELECT shop_id, item_id, row_seq, sale_time, item_price, item_cnt_day
FROM non_returns
WHERE sale_time < '2015-11-01'
QUALIFY row_number() OVER (PARTITION BY shop_id, item_id ORDER BY sale_time DESC, row_seq DESC) = 1
