-- DuckDB: what sort_records returns, over the input tables registered as views.
SELECT (row_number() OVER (ORDER BY record))::BIGINT AS place, record FROM natality_json
