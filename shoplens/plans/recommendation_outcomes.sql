-- DuckDB: what recommendation_outcomes returns, over the input tables registered as views.
WITH outcomes AS (SELECT p.created_at, p.prediction::DOUBLE AS prediction,
    (SELECT arg_min(r.recommend_level, (r.reviewed_at, r.review_id)) FROM reviews r WHERE r.customer_id = p.customer_id
     AND r.product_id = p.product_id AND r.recommend_level BETWEEN 1 AND 5 AND r.reviewed_at > p.created_at) AS level
  FROM prior_recs p WHERE p.customer_id <> 0)
SELECT date_trunc('month', created_at)::DATE AS month, count(*)::BIGINT AS recommendations, count(level)::BIGINT AS rated,
       count(*) FILTER (level >= 4)::BIGINT AS liked, avg(prediction) FILTER (level IS NOT NULL) AS mean_prediction,
       avg(level) AS mean_level, sqrt(avg((prediction - level) ** 2)) AS rmse
FROM outcomes GROUP BY 1
