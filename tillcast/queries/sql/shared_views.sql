WITH parsed AS (
    SELECT row_seq, sale_date, shop_id, item_id, loaded_at,
           CASE WHEN isfinite(item_price) THEN item_price END AS item_price,
           CASE WHEN isfinite(item_cnt_day) THEN item_cnt_day END AS item_cnt_day,
           CASE WHEN sale_date LIKE '0000-%' OR sale_date LIKE '%.0000' THEN NULL
                WHEN regexp_full_match(sale_date, '\d{4}-\d\d-\d\d') THEN try_strptime(sale_date, '%Y-%m-%d')
                WHEN regexp_full_match(sale_date, '\d\d\.\d\d\.\d{4}') THEN try_strptime(sale_date, '%d.%m.%Y')
                WHEN regexp_full_match(sale_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                    THEN try_strptime(sale_date, '%Y-%m-%d %H:%M:%S')
           END AS sale_time
    FROM daily_sales
),
records AS (
    SELECT *,
           CASE WHEN length(sale_date) = 10 THEN CAST(sale_time AS DATE) END AS sale_day,
           (year(sale_time) - 2013) * 12 + month(sale_time) AS date_block_num,
           CASE WHEN sale_day IS NULL THEN 'unreadable'
                WHEN sale_day BETWEEN '2000-01-01' AND '2015-09-30' THEN 'train'
                WHEN sale_day BETWEEN '2015-10-01' AND '2015-10-31' THEN 'val'
                ELSE 'outside'
           END AS split
    FROM parsed
),
sales AS (
    SELECT * FROM records
    WHERE shop_id IS NOT NULL AND item_id IS NOT NULL AND item_cnt_day > 0 AND sale_day IS NOT NULL
),
non_returns AS (
    SELECT * FROM records
    WHERE shop_id IS NOT NULL AND item_id IS NOT NULL AND item_cnt_day >= 0 AND sale_time IS NOT NULL
),
last_of_month AS (
    SELECT *, least(item_cnt_day, 20) AS last_quantity FROM non_returns
    QUALIFY row_number() OVER (PARTITION BY shop_id, item_id, date_block_num ORDER BY sale_time DESC, row_seq DESC) = 1
),
counts AS (
    SELECT shop_id, item_id, date_block_num, split, year(sale_day) AS date_year, month(sale_day) AS date_month,
           sum(item_cnt_day) AS units, least(sum(item_cnt_day), 20) AS item_cnt_month, avg(item_price) AS item_price
    FROM sales GROUP BY ALL
),
described_items AS (
    SELECT item_id, nullif(item_name, '') AS item_name, item_category_id,
           nullif(item_category_name, '') AS item_category_name
    FROM catalog_items JOIN item_categories USING (item_category_id)
),
lowest_categories AS (
    SELECT item_id, min(item_category_id) AS item_category_id FROM catalog_items GROUP BY item_id
),
features AS (
    SELECT split, shop_id, item_id, date_block_num, item_cnt_month, date_year, date_month, item_price,
           item_name, item_category_id, item_category_name
    FROM counts JOIN described_items USING (item_id)
),
shop_mean_scores AS (
    SELECT shop_id, item_id, item_cnt_month, prediction
    FROM features
    LEFT JOIN (SELECT shop_id, avg(item_cnt_month) AS prediction FROM features WHERE split = 'train' GROUP BY shop_id)
        USING (shop_id)
    WHERE split = 'val'
),
last_value_errors AS (
    SELECT grid_id, shop_id, item_id, coalesce(last_quantity, 0) AS prediction, coalesce(actual, 0) AS item_cnt_month,
           coalesce(last_quantity, 0) - coalesce(actual, 0) AS error
    FROM forecast_grid
    LEFT JOIN (SELECT shop_id, item_id, last_quantity FROM last_of_month WHERE date_block_num = 33)
        USING (shop_id, item_id)
    LEFT JOIN (SELECT shop_id, item_id, item_cnt_month AS actual FROM counts WHERE date_block_num = 34)
        USING (shop_id, item_id)
)
