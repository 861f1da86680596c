-- DuckDB: what trending_products returns, over the input tables registered as views.
WITH views AS (
    SELECT DISTINCT td_ip, product_id, CAST(make_timestamp(CAST(time AS BIGINT) * 1000000) AS DATE) AS day
    FROM user_browsing JOIN products
    ON regexp_replace(lower(td_path), '(.)/$', '\1') = '/products/' || product_id
    WHERE td_ip IS NOT NULL AND time <> 0),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM views),
counted AS (
    SELECT days.day, product_id, count(DISTINCT td_ip) AS visitors
    FROM days JOIN views ON views.day BETWEEN days.day - 6 AND days.day GROUP BY ALL)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY visitors DESC, product_id) AS INTEGER) AS place, product_id, visitors
FROM counted QUALIFY place <= 10
