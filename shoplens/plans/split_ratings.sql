-- DuckDB: what split_ratings returns, over the input tables registered as views.
SELECT customer_id, product_id, recommend_level,
       CASE WHEN (('0x' || substr(md5(concat_ws(':', '42', customer_id, product_id)), 1, 8))::BIGINT % 10) <= 5 THEN 'training' WHEN (('0x' || substr(md5(concat_ws(':', '42', customer_id, product_id)), 1, 8))::BIGINT % 10) <= 7 THEN 'validation' ELSE 'test' END AS split
FROM reviews WHERE customer_id IS NOT NULL AND customer_id <> 0
