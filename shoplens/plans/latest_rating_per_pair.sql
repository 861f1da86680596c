-- DuckDB: what latest_rating_per_pair returns, over the input tables registered as views.
SELECT customer_id, product_id, recommend_level, reviewed_at, review_id FROM reviews
WHERE customer_id IS NOT NULL AND customer_id <> 0 AND recommend_level BETWEEN 1 AND 5
QUALIFY row_number() OVER (PARTITION BY customer_id, product_id ORDER BY reviewed_at DESC, review_id DESC) = 1
