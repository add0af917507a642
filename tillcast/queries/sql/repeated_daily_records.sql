SELECT shop_id, item_id, sale_day, sum(n)::BIGINT AS n_records, count(*) AS n_versions,
       min(lowest) AS first_row_seq, max(highest) AS last_row_seq
FROM (
    SELECT shop_id, item_id, sale_day, item_price, item_cnt_day,
           count(*) AS n, min(row_seq) AS lowest, max(row_seq) AS highest
    FROM records
    WHERE shop_id IS NOT NULL AND item_id IS NOT NULL AND sale_day IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
HAVING sum(n) > 1
