SELECT CASE grouping(date_block_num, shop_id, item_category_id)
            WHEN 0 THEN 'month_shop_category' WHEN 1 THEN 'month_shop' WHEN 2 THEN 'month_category' WHEN 3 THEN 'month'
            ELSE 'all'
       END AS grain,
       date_block_num, shop_id, item_category_id, count(*) AS n_sales, count(DISTINCT item_id) AS n_items,
       sum(item_cnt_day) AS units, coalesce(sum(item_price * item_cnt_day) FILTER (item_price > 0), 0) AS revenue
FROM sales LEFT JOIN lowest_categories USING (item_id)
GROUP BY GROUPING SETS (
    (date_block_num, shop_id, item_category_id), (date_block_num, shop_id), (date_block_num, item_category_id),
    (date_block_num), ()
)
HAVING count(*) > 0
