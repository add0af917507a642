SELECT shop_id, item_id, date_block_num,
       least(coalesce(sum(item_cnt_day) FILTER (is_late IS NOT TRUE), 0), 20) AS count_at_close,
       least(sum(item_cnt_day), 20) AS final_count,
       count(*) FILTER (is_late) AS n_late,
       max(loaded_at) FILTER (is_late) AS last_loaded_at
FROM (SELECT *, loaded_at >= date_trunc('month', sale_day) + INTERVAL 1 MONTH + INTERVAL 1 DAY AS is_late FROM sales)
GROUP BY ALL
HAVING count_at_close <> final_count
