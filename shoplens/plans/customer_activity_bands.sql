-- DuckDB: what customer_activity_bands returns, over the input tables registered as views.
WITH per_customer AS (
  SELECT customer_id, count(DISTINCT product_id) AS n, count(*) AS ratings FROM (SELECT * FROM reviews WHERE customer_id IS NOT NULL AND customer_id <> 0 AND recommend_level BETWEEN 1 AND 5 QUALIFY row_number() OVER (PARTITION BY review_id) = 1) v GROUP BY customer_id)
SELECT CASE WHEN n = 1 THEN '1' WHEN n <= 4 THEN '2-4' WHEN n <= 19 THEN '5-19' WHEN n <= 99 THEN '20-99' ELSE '100+' END AS band,
       count(*)::BIGINT AS customers, sum(ratings)::BIGINT AS ratings, max(n)::BIGINT AS max_products
FROM per_customer GROUP BY 1
