-- DuckDB: what erase_customers returns, over the input tables registered as views.
SELECT table_name, count(*) FILTER (erased) AS rows_removed, count(*) FILTER (NOT erased) AS rows_left,
    count(DISTINCT customer_id) FILTER (NOT erased) AS customers_left
FROM (SELECT 'reviews' AS table_name, customer_id, coalesce(customer_id IN (101, 102, 103), false) AS erased FROM reviews
      UNION ALL SELECT 'prior_recs', customer_id, coalesce(customer_id IN (101, 102, 103), false) FROM prior_recs)
GROUP BY table_name
