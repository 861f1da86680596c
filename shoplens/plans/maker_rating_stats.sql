-- DuckDB: per maker, catalogue products, rated products, ratings (copies once) and mean level.
WITH rated AS (
  SELECT product_id, count(*) AS n, sum(recommend_level) AS s
  FROM (SELECT * FROM reviews WHERE recommend_level BETWEEN 1 AND 5 QUALIFY row_number() OVER (PARTITION BY review_id) = 1)
  GROUP BY product_id)
SELECT p.maker_id, count(*)::BIGINT AS products, count(r.n)::BIGINT AS rated_products,
       coalesce(sum(r.n), 0)::BIGINT AS ratings, (sum(r.s)::DOUBLE / sum(r.n)) AS avg_level
FROM products p LEFT JOIN rated r ON r.product_id = p.product_id
WHERE p.maker_id IS NOT NULL
GROUP BY p.maker_id
