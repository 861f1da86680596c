-- DuckDB: what dedupe_reviews returns, over the input tables registered as views.
SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id) = 1
