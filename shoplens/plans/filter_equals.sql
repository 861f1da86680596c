-- DuckDB: what filter_equals returns, over the input tables registered as views.
SELECT * FROM reviews WHERE customer_id = 101
