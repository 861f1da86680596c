-- DuckDB: what rating_histogram returns, over the input tables registered as views.
SELECT recommend_level, count(DISTINCT review_id)::BIGINT AS reviews FROM reviews GROUP BY recommend_level
