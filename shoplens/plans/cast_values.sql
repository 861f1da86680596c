-- DuckDB: what cast_values returns, over the input tables registered as views.
SELECT review_id, customer_id::VARCHAR AS customer_text, product_id::VARCHAR AS product_text,
       recommend_level::DOUBLE AS level_value FROM reviews
