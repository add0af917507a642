SELECT item_id, n_catalog_rows, n_matches, coalesce(n, 0) AS n_pair_months,
       coalesce(n, 0) * (n_matches - 1) AS surplus_rows
FROM (SELECT item_id, count(*) AS n_matches FROM described_items GROUP BY item_id)
JOIN (SELECT item_id, count(*) AS n_catalog_rows FROM catalog_items GROUP BY item_id) USING (item_id)
LEFT JOIN (SELECT item_id, count(*) AS n FROM counts GROUP BY item_id) USING (item_id)
WHERE n_matches > 1
