SELECT date_block_num, item_category_id, row_number() OVER (category ORDER BY units DESC, item_id) AS sales_rank,
       item_id, units, units / sum(units) OVER category AS unit_share
FROM (SELECT date_block_num, item_id, sum(item_cnt_day) AS units FROM sales GROUP BY ALL)
JOIN lowest_categories USING (item_id)
WHERE item_category_id IS NOT NULL
WINDOW category AS (PARTITION BY date_block_num, item_category_id)
QUALIFY sales_rank <= 5
