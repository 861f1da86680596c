-- DuckDB: what quarantine_bad_reviews returns, over the input tables registered as views.
SELECT r.review_id, r.customer_id, r.product_id, r.recommend_level,
       CASE WHEN r.customer_id IS NULL THEN 'null_customer'
            WHEN r.customer_id = 0 THEN 'guest_customer'
            WHEN r.recommend_level IS NULL THEN 'null_level'
            WHEN r.recommend_level NOT BETWEEN 1 AND 5 THEN 'level_out_of_range'
            WHEN p.pid IS NULL THEN 'unknown_product'
            WHEN row_number() OVER (PARTITION BY r.review_id) > 1 THEN 'duplicate' END AS reason
FROM reviews r LEFT JOIN (SELECT DISTINCT product_id AS pid FROM products) p ON p.pid = r.product_id
