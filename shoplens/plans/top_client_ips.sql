-- DuckDB: what top_client_ips returns, over the input tables registered as views.
SELECT (row_number() OVER (ORDER BY count(*) DESC, td_ip))::INTEGER AS ip_rank, td_ip, count(*)::BIGINT AS hits,
       count(*)::DOUBLE / (SELECT count(*) FROM user_browsing) AS share
FROM user_browsing WHERE td_ip IS NOT NULL GROUP BY td_ip ORDER BY hits DESC, td_ip LIMIT 10
