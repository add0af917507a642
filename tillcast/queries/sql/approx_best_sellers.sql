SELECT item_id, count(*) AS est_sales, (SELECT count(*) FROM sales) AS n_total
FROM sales
GROUP BY item_id
HAVING count(*) * 2000 >= (SELECT count(*) FROM sales)
