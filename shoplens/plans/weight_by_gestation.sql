-- DuckDB: births, mean and population standard deviation of weight per gestation week.
SELECT gestation_weeks, count(*)::BIGINT AS births, round(avg(weight_pounds), 6) AS avg_weight,
       round(stddev_pop(weight_pounds), 6) AS sd_weight
FROM natality
WHERE weight_pounds IS NOT NULL AND mother_age IS NOT NULL AND father_age IS NOT NULL AND gestation_weeks IS NOT NULL
  AND weight_gain_pounds IS NOT NULL AND apgar_5min IS NOT NULL AND NOT isnan(weight_pounds)
GROUP BY gestation_weeks
