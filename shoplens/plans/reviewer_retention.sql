-- DuckDB: what reviewer_retention returns, over the input tables registered as views.
WITH months AS (SELECT DISTINCT customer_id, date_trunc('month', reviewed_at)::DATE AS month FROM reviews WHERE customer_id <> 0),
firsts AS (SELECT customer_id, min(month) AS cohort FROM months GROUP BY ALL),
sizes AS (SELECT cohort, count(*) AS n FROM firsts GROUP BY ALL)
SELECT cohort, datediff('month', cohort, month)::INTEGER AS months_later, count(*)::BIGINT AS customers, count(*)::DOUBLE / any_value(n) AS share
FROM months JOIN firsts USING (customer_id) JOIN sizes USING (cohort) GROUP BY 1, 2
