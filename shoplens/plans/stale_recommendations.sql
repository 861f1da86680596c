-- DuckDB: what stale_recommendations returns, over the input tables registered as views.
SELECT r.customer_id, r.product_id, r.prediction, r.created_at, f.first_reviewed_at
FROM prior_recs r JOIN (SELECT customer_id, product_id, min(reviewed_at) AS first_reviewed_at FROM reviews
                        GROUP BY customer_id, product_id) f
  ON f.customer_id = r.customer_id AND f.product_id = r.product_id
