-- DuckDB: what referrer_host_counts returns, over the input tables registered as views.
SELECT lower(regexp_extract(td_referrer, '^.*?://([^/?#:]*)', 1)) AS referrer_host, count(*)::BIGINT AS hits
FROM user_browsing WHERE contains(td_referrer, '://') AND regexp_extract(td_referrer, '^.*?://([^/?#:]*)', 1) <> ''
GROUP BY 1
