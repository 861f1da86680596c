-- DuckDB: what order_by_score returns, over the input tables registered as views.
SELECT (row_number() OVER (ORDER BY prediction DESC, customer_id, product_id))::BIGINT AS place,
       customer_id, product_id, prediction
FROM prior_recs
