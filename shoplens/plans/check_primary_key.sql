-- DuckDB: what check_primary_key returns, over the input tables registered as views.
SELECT customer_id, product_id, count(*)::BIGINT AS row_count
FROM reviews GROUP BY customer_id, product_id
HAVING count(*) > 1 OR customer_id IS NULL OR product_id IS NULL
