-- DuckDB: what join_item_details returns, over the input tables registered as views.
SELECT r.customer_id, r.product_id, r.prediction, p.maker_id, p.spec_color
FROM prior_recs r JOIN products p ON p.product_id = r.product_id
