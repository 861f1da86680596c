-- DuckDB: what top_k returns, over the input tables registered as views.
SELECT (row_number() OVER (ORDER BY prediction DESC, product_id, customer_id))::INTEGER AS rec_rank,
       customer_id, product_id, prediction
FROM prior_recs ORDER BY prediction DESC, product_id, customer_id LIMIT 5
