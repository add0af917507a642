SELECT CASE grouping(shop_id, item_category_id) WHEN 1 THEN 'shop' WHEN 2 THEN 'category' ELSE 'all' END AS grain,
       coalesce(shop_id, item_category_id) AS segment_id,
       count(*) AS n_rows, avg(error) AS mean_error, sqrt(avg(error * error)) AS rmse
FROM last_value_errors LEFT JOIN lowest_categories USING (item_id)
GROUP BY GROUPING SETS ((shop_id), (item_category_id), ())
HAVING count(*) > 0
