-- DuckDB: what check_foreign_key returns, over the input tables registered as views.
SELECT r.review_id, r.product_id FROM reviews r
WHERE r.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = r.product_id)
