WITH series AS (
    SELECT shop_id, item_id, [coalesce(by_month[number], 0) FOR number IN range(first_month, 35)] AS months
    FROM (
        SELECT shop_id, item_id, min(date_block_num) AS first_month,
               map_from_entries(list((date_block_num, item_cnt_month))) AS by_month
        FROM counts WHERE date_block_num BETWEEN 1 AND 34 GROUP BY ALL
    )
)
SELECT grid_id, coalesce(list_reduce(months, lambda smoothed, sold: 0.5 * sold + 0.5 * smoothed), 0) AS item_cnt_month,
       coalesce(len(months), 0) AS n_months
FROM forecast_grid LEFT JOIN series USING (shop_id, item_id)
