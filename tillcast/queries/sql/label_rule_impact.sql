SELECT date_block_num, count(*) AS n_pairs, count(*) FILTER (gross > 20) AS n_capped,
       count(*) FILTER (capped <> netted) AS n_changed, sum(gross) AS gross_units, sum(returned) AS returned_units,
       sum(capped) AS label_units, sum(netted) AS net_label_units
FROM (
    SELECT date_block_num, sum(greatest(item_cnt_day, 0)) AS gross, sum(greatest(-item_cnt_day, 0)) AS returned,
           least(gross, 20) AS capped, least(greatest(gross - returned, 0), 20) AS netted
    FROM records
    WHERE shop_id IS NOT NULL AND item_id IS NOT NULL AND item_cnt_day <> 0 AND sale_day IS NOT NULL
    GROUP BY shop_id, item_id, date_block_num
)
GROUP BY date_block_num
