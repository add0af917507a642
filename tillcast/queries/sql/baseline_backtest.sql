WITH errors AS (
    SELECT g.date_block_num,
           coalesce(l.last_quantity, 0) - coalesce(a.item_cnt_month, 0) AS last_value,
           coalesce(p.item_cnt_month, 0) - coalesce(a.item_cnt_month, 0) AS previous_month,
           coalesce(a.item_cnt_month, 0) AS zero
    FROM (SELECT shop_id, item_id, unnest(range(2, 35)) AS date_block_num FROM forecast_grid) g
    LEFT JOIN counts a ON a.shop_id = g.shop_id AND a.item_id = g.item_id AND a.date_block_num = g.date_block_num
    LEFT JOIN counts p ON p.shop_id = g.shop_id AND p.item_id = g.item_id AND p.date_block_num = g.date_block_num - 1
    LEFT JOIN last_of_month l
        ON l.shop_id = g.shop_id AND l.item_id = g.item_id AND l.date_block_num = g.date_block_num - 1
)
SELECT date_block_num, method, count(error) AS n_rows, sqrt(avg(error * error)) AS rmse
FROM (SELECT range AS date_block_num, unnest(['last_value', 'previous_month', 'zero']) AS method FROM range(2, 35))
LEFT JOIN (FROM errors UNPIVOT (error FOR method IN (last_value, previous_month, zero))) USING (date_block_num, method)
GROUP BY ALL
