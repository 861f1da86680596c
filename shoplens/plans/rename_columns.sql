-- DuckDB: what rename_columns returns, over the input tables registered as views.
SELECT userId AS user_id, accoId AS acco_id, rating, rated_at FROM acco_ratings
