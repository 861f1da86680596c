-- DuckDB: what json_export_scan returns, over the input tables registered as views.
SELECT record FROM natality_json
