SELECT shop_id, sale_day + 1 AS gap_start, next_day - 1 AS gap_end, next_day - sale_day - 1 AS n_days
FROM (
    SELECT shop_id, sale_day, lead(sale_day) OVER (PARTITION BY shop_id ORDER BY sale_day) AS next_day
    FROM records
    WHERE shop_id IS NOT NULL AND sale_day BETWEEN '2013-01-01' AND '2015-10-31'
)
WHERE next_day - sale_day > 1
