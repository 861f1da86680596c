-- DuckDB: what product_rating_stats returns, over the input tables registered as views.
WITH rated AS (
  SELECT product_id, count(*) AS n, avg(recommend_level) AS a FROM
    (SELECT * FROM reviews WHERE recommend_level BETWEEN 1 AND 5 QUALIFY row_number() OVER (PARTITION BY review_id) = 1)
  GROUP BY product_id)
SELECT p.product_id, p.product_name, p.category, coalesce(r.n, 0)::BIGINT AS ratings, r.a::DOUBLE AS avg_level
FROM products p LEFT JOIN rated r ON r.product_id = p.product_id
