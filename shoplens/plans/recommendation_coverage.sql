-- DuckDB: per category, catalogue size, products recommended, customers reached, share recommended.
WITH reached AS (
  SELECT p.category, count(DISTINCT r.product_id) AS recommended, count(DISTINCT r.customer_id) AS customers
  FROM prior_recs r JOIN products p ON p.product_id = r.product_id GROUP BY p.category),
sizes AS (SELECT category, count(*) AS products FROM products GROUP BY category)
SELECT s.category, s.products::BIGINT AS products, coalesce(r.recommended, 0)::BIGINT AS recommended,
       coalesce(r.customers, 0)::BIGINT AS customers, coalesce(r.recommended, 0)::DOUBLE / s.products AS share
FROM sizes s LEFT JOIN reached r ON r.category = s.category
