-- DuckDB: what preview_rows returns, over the input tables registered as views.
SELECT * FROM reviews ORDER BY review_id LIMIT 20
