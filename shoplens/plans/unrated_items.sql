-- DuckDB: what unrated_items returns, over the input tables registered as views.
SELECT p.product_id FROM products p
WHERE NOT EXISTS (SELECT 1 FROM reviews r WHERE r.customer_id = 101 AND r.product_id = p.product_id)
