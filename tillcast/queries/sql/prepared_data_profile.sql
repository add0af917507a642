WITH cells AS (
    SELECT split, column_name, amount
    FROM (SELECT split, COLUMNS('_id$|^date_|^item_cnt_month$|^item_price$')::DOUBLE FROM features)
    UNPIVOT INCLUDE NULLS (
        amount FOR column_name IN (
            shop_id, item_id, item_category_id, date_year, date_month, date_block_num, item_cnt_month, item_price
        )
    )
),
expected AS (
    SELECT split, unnest([
        'shop_id', 'item_id', 'item_category_id', 'date_year', 'date_month', 'date_block_num',
        'item_cnt_month', 'item_price'
    ]) AS column_name
    FROM (VALUES ('train'), ('val')) splits(split)
)
SELECT split, column_name, count(amount) AS n_values, count(cells.split) - count(amount) AS n_missing,
       min(amount) AS min_value, max(amount) AS max_value, avg(amount) AS mean_value, stddev_pop(amount) AS std_value
FROM expected LEFT JOIN cells USING (split, column_name)
GROUP BY ALL
