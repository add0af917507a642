SELECT item_category_id, pct, len(prices) AS n_prices, prices[(len(prices) * pct + 99) // 100] AS est_price
FROM (
    SELECT item_category_id, list_sort(list(item_price)) AS prices, unnest([1, 25, 50, 75, 99]::BIGINT[]) AS pct
    FROM sales JOIN lowest_categories USING (item_id)
    WHERE item_category_id IS NOT NULL AND item_price IS NOT NULL
    GROUP BY item_category_id
)
