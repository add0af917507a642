SELECT fate, count(*) AS n_rows, coalesce(sum(item_cnt_day), 0) AS units
FROM (
    SELECT item_cnt_day,
           CASE WHEN split = 'unreadable' THEN 'bad_date'
                WHEN split = 'outside' THEN 'outside_windows'
                WHEN item_cnt_day IS NULL THEN 'no_quantity'
                WHEN item_cnt_day < 0 THEN 'return'
                WHEN item_cnt_day = 0 THEN 'zero'
                WHEN shop_id IS NULL OR item_id IS NULL THEN 'null_key'
                WHEN NOT EXISTS (FROM catalog_items c WHERE c.item_id = r.item_id) THEN 'unknown_item'
                WHEN NOT EXISTS (FROM described_items d WHERE d.item_id = r.item_id) THEN 'unknown_category'
                ELSE split
           END AS fate
    FROM records r
)
GROUP BY fate
