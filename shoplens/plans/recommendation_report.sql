-- DuckDB: what recommendation_report returns, over the input tables registered as views.
SELECT (row_number() OVER (ORDER BY r.prediction DESC, r.product_id))::INTEGER AS place,
       r.product_id, p.maker_id, p.spec_color, r.prediction
FROM prior_recs r JOIN products p ON p.product_id = r.product_id
WHERE r.customer_id = 101
