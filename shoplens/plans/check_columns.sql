-- DuckDB: what check_columns returns, over the input tables registered as views.
SELECT review_id, 'customer_id' AS column_name FROM reviews WHERE customer_id IS NULL
UNION ALL SELECT review_id, 'product_id' FROM reviews WHERE product_id IS NULL
UNION ALL SELECT review_id, 'recommend_level' FROM reviews WHERE recommend_level IS NULL
