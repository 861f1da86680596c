-- DuckDB: what ratings_quality_report returns, over the input tables registered as views.
WITH pairs AS (
  SELECT customer_id, product_id, count(DISTINCT review_id) AS ids, count(DISTINCT recommend_level) AS levels
  FROM reviews WHERE customer_id IS NOT NULL AND product_id IS NOT NULL GROUP BY customer_id, product_id)
SELECT 'rows' AS check_name, count(*)::BIGINT AS row_count FROM reviews
UNION ALL SELECT 'exact_copies', (count(*) - count(DISTINCT review_id))::BIGINT FROM reviews
UNION ALL SELECT 'null_customer', count(*)::BIGINT FROM reviews WHERE customer_id IS NULL
UNION ALL SELECT 'guest_customer', count(*)::BIGINT FROM reviews WHERE customer_id = 0
UNION ALL SELECT 'null_level', count(*)::BIGINT FROM reviews WHERE recommend_level IS NULL
UNION ALL SELECT 'level_out_of_range', count(*)::BIGINT FROM reviews WHERE recommend_level NOT BETWEEN 1 AND 5
UNION ALL SELECT 'unknown_product', count(*)::BIGINT FROM reviews r
  WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = r.product_id)
UNION ALL SELECT 'null_text', count(*)::BIGINT FROM reviews WHERE review_text IS NULL
UNION ALL SELECT 'repeated_pairs', count(*)::BIGINT FROM pairs WHERE ids >= 2
UNION ALL SELECT 'conflicting_pairs', count(*)::BIGINT FROM pairs WHERE ids >= 2 AND levels >= 2
