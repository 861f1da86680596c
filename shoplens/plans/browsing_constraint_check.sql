-- DuckDB: what browsing_constraint_check returns, over the input tables registered as views.
SELECT time, td_ip, 'time' AS column_name, NULL::INTEGER AS value_length FROM user_browsing WHERE time IS NULL
UNION ALL SELECT time, td_ip, 'td_referrer', length(td_referrer)::INTEGER FROM user_browsing WHERE length(td_referrer) > 255
UNION ALL SELECT time, td_ip, 'td_path', length(td_path)::INTEGER FROM user_browsing WHERE length(td_path) > 255
UNION ALL SELECT time, td_ip, 'td_url', length(td_url)::INTEGER FROM user_browsing WHERE length(td_url) > 255
