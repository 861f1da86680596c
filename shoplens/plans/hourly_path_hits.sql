-- DuckDB: what hourly_path_hits returns, over the input tables registered as views.
SELECT TIMESTAMP '1970-01-01 00:00:00' + to_seconds(time - time % 3600) AS hour, CASE WHEN lower(td_path) LIKE '%/' AND lower(td_path) <> '/' THEN left(lower(td_path), length(lower(td_path)) - 1) ELSE lower(td_path) END AS path, count(*)::BIGINT AS hits
FROM user_browsing WHERE time <> 0 AND td_path IS NOT NULL GROUP BY 1, 2
