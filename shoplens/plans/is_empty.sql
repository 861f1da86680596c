-- DuckDB: what is_empty returns, over the input tables registered as views.
SELECT 'reviews' AS source, NOT EXISTS (SELECT 1 FROM reviews) AS is_empty
UNION ALL SELECT 'products', NOT EXISTS (SELECT 1 FROM products)
UNION ALL SELECT 'prior_recs', NOT EXISTS (SELECT 1 FROM prior_recs)
UNION ALL SELECT 'natality', NOT EXISTS (SELECT 1 FROM natality)
UNION ALL SELECT 'natality_json', NOT EXISTS (SELECT 1 FROM natality_json)
UNION ALL SELECT 'reviews_of_customer', NOT EXISTS (SELECT 1 FROM reviews WHERE customer_id = -1)
