-- DuckDB: what complete_recommendations returns, over the input tables registered as views.
WITH customers AS (SELECT customer_id FROM prior_recs WHERE customer_id <> 0 UNION SELECT customer_id FROM reviews WHERE customer_id <> 0),
likers AS (SELECT product_id, count(DISTINCT customer_id) AS n FROM reviews WHERE customer_id <> 0 AND recommend_level IN (4, 5) GROUP BY ALL),
recs AS (SELECT customer_id, product_id, any_value(prediction) AS prediction FROM prior_recs GROUP BY ALL),
open AS (SELECT c.customer_id, p.product_id, r.prediction, r.product_id IS NOT NULL AS offered, coalesce(l.n, 0) AS n
  FROM customers c CROSS JOIN (SELECT DISTINCT product_id FROM products) p
  LEFT JOIN recs r ON r.customer_id = c.customer_id AND r.product_id = p.product_id LEFT JOIN likers l ON l.product_id = p.product_id
  WHERE NOT EXISTS (SELECT 1 FROM reviews v WHERE v.customer_id = c.customer_id AND v.product_id = p.product_id))
SELECT customer_id, product_id,
       (row_number() OVER (PARTITION BY customer_id ORDER BY offered DESC, offered AND isnan(prediction), prediction DESC, CASE WHEN offered THEN 0 ELSE -n END, product_id))::INTEGER AS rec_rank, prediction
FROM open QUALIFY rec_rank <= 5
