-- DuckDB: what customer_rating_stats returns, over the input tables registered as views.
SELECT customer_id, count(*)::BIGINT AS ratings, count(DISTINCT product_id)::BIGINT AS products,
       avg(recommend_level)::DOUBLE AS avg_level, min(reviewed_at) AS first_at, max(reviewed_at) AS last_at
FROM (SELECT * FROM reviews WHERE customer_id IS NOT NULL AND customer_id <> 0 AND recommend_level BETWEEN 1 AND 5 QUALIFY row_number() OVER (PARTITION BY review_id) = 1) v GROUP BY customer_id
