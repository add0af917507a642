SELECT item_id,
       CASE WHEN item_id IN (SELECT item_id FROM catalog_items) THEN 'unknown_category' ELSE 'unknown_item' END
           AS reason,
       count(*) AS n_sales, sum(item_cnt_day) AS units, count(DISTINCT shop_id) AS n_shops,
       min(sale_day) AS first_day, max(sale_day) AS last_day
FROM sales ANTI JOIN described_items USING (item_id)
GROUP BY item_id
