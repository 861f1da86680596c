-- DuckDB: what product_view_to_review_rate returns, over the input tables registered as views.
WITH views AS (SELECT CASE WHEN lower(td_path) LIKE '%/' AND lower(td_path) <> '/' THEN left(lower(td_path), length(lower(td_path)) - 1) ELSE lower(td_path) END AS path, count(*) AS n FROM user_browsing WHERE td_path IS NOT NULL GROUP BY 1),
reviewed AS (SELECT product_id, count(DISTINCT review_id) AS n FROM reviews GROUP BY product_id)
SELECT p.product_id, coalesce(v.n, 0)::BIGINT AS views, coalesce(r.n, 0)::BIGINT AS reviews,
       CASE WHEN coalesce(v.n, 0) > 0 THEN coalesce(r.n, 0)::DOUBLE / v.n END AS reviews_per_view
FROM products p LEFT JOIN views v ON v.path = '/products/' || p.product_id::VARCHAR
LEFT JOIN reviewed r ON r.product_id = p.product_id
