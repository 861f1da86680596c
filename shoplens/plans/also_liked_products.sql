-- DuckDB: what also_liked_products returns, over the input tables registered as views.
WITH likes AS (SELECT DISTINCT customer_id, product_id FROM reviews SEMI JOIN products USING (product_id) WHERE customer_id <> 0 AND recommend_level IN (4, 5)),
likers AS (SELECT product_id, count(*) AS n FROM likes GROUP BY ALL),
pairs AS (SELECT a.product_id AS p, b.product_id AS q, count(*) AS common FROM likes a JOIN likes b USING (customer_id) WHERE a.product_id <> b.product_id GROUP BY ALL HAVING count(*) >= 2)
SELECT p AS product_id, q AS also_product_id,
       (row_number() OVER (PARTITION BY p ORDER BY common::DOUBLE / (a.n + b.n - common) DESC, q))::INTEGER AS rec_rank,
       common::BIGINT AS common, common::DOUBLE / (a.n + b.n - common) AS similarity
FROM pairs JOIN likers a ON a.product_id = p JOIN likers b ON b.product_id = q QUALIFY rec_rank <= 5
