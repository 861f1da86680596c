-- DuckDB: reviews (copies once) per whole number of days between writing and export.
SELECT floor((epoch_us(loaded_at) - epoch_us(reviewed_at)) / 86400000000)::INTEGER AS lag_days,
       count(DISTINCT review_id)::BIGINT AS reviews
FROM reviews GROUP BY 1
