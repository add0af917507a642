SELECT CAST(range AS DATE) AS sale_day, EXISTS (FROM records r WHERE r.sale_day = range) AS has_records
FROM range(DATE '2000-01-01', DATE '2015-11-01', INTERVAL 1 DAY)
