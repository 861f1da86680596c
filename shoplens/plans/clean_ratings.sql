-- DuckDB: what clean_ratings returns, over the input tables registered as views.
SELECT customer_id, product_id, recommend_level FROM reviews WHERE customer_id <> 0
