SELECT shop_id, count(*) AS n_pairs, count(*) FILTER (is_outside) AS n_outside, sum(item_cnt_month) AS total_count,
       coalesce(sum(item_cnt_month) FILTER (is_outside), 0) AS outside_count,
       outside_count / total_count AS outside_share
FROM (
    SELECT *, NOT EXISTS (FROM forecast_grid g WHERE g.shop_id = c.shop_id AND g.item_id = c.item_id) AS is_outside
    FROM counts c WHERE split = 'val'
)
GROUP BY shop_id
