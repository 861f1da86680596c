-- DuckDB: what unrated_candidate_counts returns, over the input tables registered as views.
WITH customers AS (SELECT DISTINCT customer_id FROM reviews WHERE customer_id IS NOT NULL AND customer_id <> 0),
rated AS (SELECT customer_id, count(DISTINCT product_id) AS n FROM reviews r
          WHERE customer_id IS NOT NULL AND customer_id <> 0 AND EXISTS (SELECT 1 FROM products p WHERE p.product_id = r.product_id) GROUP BY customer_id)
SELECT c.customer_id, coalesce(r.n, 0)::BIGINT AS rated_in_catalog,
       ((SELECT count(*) FROM products) - coalesce(r.n, 0))::BIGINT AS candidates
FROM customers c LEFT JOIN rated r ON r.customer_id = c.customer_id
