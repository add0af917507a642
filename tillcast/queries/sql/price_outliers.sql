SELECT row_seq, shop_id, item_id, item_price, median_price,
       CASE WHEN item_price <= 0 THEN 'not_positive'
            WHEN item_price > 10 * median_price THEN 'too_high'
            WHEN 10 * item_price < median_price THEN 'too_low'
       END AS reason
FROM sales
LEFT JOIN (
    SELECT item_id, item_price AS median_price FROM sales WHERE item_price > 0
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY item_price)
        = (count(*) OVER (PARTITION BY item_id) + 1) // 2
) USING (item_id)
WHERE reason IS NOT NULL
