SELECT sale_date, n_rows, sale_day AS day_first,
       CASE WHEN sale_day IS NOT NULL THEN coalesce(CAST(try_strptime(sale_date, '%m.%d.%Y') AS DATE), sale_day) END
           AS month_first,
       CASE WHEN split IN ('train', 'val') THEN split ELSE 'none' END AS day_first_split,
       CASE WHEN month_first BETWEEN '2000-01-01' AND '2015-09-30' THEN 'train'
            WHEN month_first BETWEEN '2015-10-01' AND '2015-10-31' THEN 'val'
            ELSE 'none'
       END AS month_first_split
FROM (SELECT sale_date, sale_day, split, count(*) AS n_rows FROM records WHERE sale_date IS NOT NULL GROUP BY ALL)
