-- DuckDB: what pair_with_user returns, over the input tables registered as views.
SELECT 101::INTEGER AS customer_id, product_id FROM products
