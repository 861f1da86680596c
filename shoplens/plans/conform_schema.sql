-- DuckDB: what conform_schema returns, over the input tables registered as views.
SELECT customer_id::VARCHAR AS customer_id, product_id::VARCHAR AS product_id, prediction FROM prior_recs
