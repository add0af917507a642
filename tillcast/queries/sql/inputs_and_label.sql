SELECT [shop_id, item_id, date_block_num, date_year, date_month, item_price, item_category_id] AS features,
       item_cnt_month AS label
FROM features WHERE split = 'train' AND item_price IS NOT NULL
