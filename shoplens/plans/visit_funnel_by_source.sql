-- DuckDB: what visit_funnel_by_source returns, over the input tables registered as views.
WITH hits AS (SELECT td_ip, time::BIGINT AS t, nullif(lower(regexp_extract(td_referrer, '^.*?://([^/?#:]*)', 1, 's')), '') AS host,
    CASE WHEN lower(td_path) LIKE '%_/' THEN left(lower(td_path), -1) ELSE lower(td_path) END AS path
  FROM user_browsing WHERE td_ip IS NOT NULL AND time <> 0),
starts AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY td_ip ORDER BY t) <= 1800 THEN 0 ELSE 1 END AS new FROM hits),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY td_ip ORDER BY t) AS visit FROM starts),
visits AS (SELECT td_ip, visit, min((t, host IS NULL, host)) AS source, bool_or(regexp_full_match(path, '/products/[0-9]+')) AS product,
    bool_or(path = '/cart') AS cart, bool_or(path = '/checkout') AS checkout FROM numbered GROUP BY ALL)
SELECT coalesce(source[3], '(direct)') AS source, count(*)::BIGINT AS visits, count(*) FILTER (product)::BIGINT AS product_visits,
       count(*) FILTER (cart)::BIGINT AS cart_visits, count(*) FILTER (checkout)::BIGINT AS checkout_visits
FROM visits GROUP BY 1
