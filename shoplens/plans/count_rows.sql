-- DuckDB: what count_rows returns, over the input tables registered as views.
SELECT 'reviews' AS stage, count(*)::BIGINT AS row_count FROM reviews
UNION ALL SELECT 'clean_ratings', count(*)::BIGINT FROM reviews WHERE customer_id IS NOT NULL AND customer_id <> 0
UNION ALL SELECT 'rated', count(*)::BIGINT FROM reviews WHERE customer_id IS NOT NULL AND customer_id <> 0 AND customer_id = 101
UNION ALL SELECT 'candidates', count(*)::BIGINT FROM products p
  WHERE NOT EXISTS (SELECT 1 FROM reviews r WHERE r.customer_id = 101 AND r.product_id = p.product_id)
UNION ALL SELECT 'training', count(*)::BIGINT FROM reviews
  WHERE customer_id IS NOT NULL AND customer_id <> 0 AND recommend_level IS NOT NULL AND (('0x' || substr(md5(concat_ws(':', '42', customer_id, product_id)), 1, 8))::BIGINT % 10) <= 5
