SELECT CAST(days.range AS DATE) AS sale_day,
       CASE WHEN days.range < '2015-10-01' THEN 'train' ELSE 'val' END AS split,
       count(r.sale_day) AS n_records,
       count(DISTINCT r.shop_id) FILTER (r.sale_day IS NOT NULL) AS n_shops,
       count(r.sale_time) - count(r.sale_day) AS n_timed
FROM range(DATE '2000-01-01', DATE '2015-11-01', INTERVAL 1 DAY) days
LEFT JOIN records r ON date_trunc('day', r.sale_time) = days.range
GROUP BY days.range
