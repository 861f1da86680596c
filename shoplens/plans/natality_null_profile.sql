-- DuckDB: what natality_null_profile returns, over the input tables registered as views.
SELECT 'year' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE year IS NULL)::BIGINT AS null_rows, (0)::BIGINT AS nan_rows, (count(*) FILTER (WHERE year = 99))::BIGINT AS code_99_rows FROM natality
UNION ALL SELECT 'month' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE month IS NULL)::BIGINT AS null_rows, (0)::BIGINT AS nan_rows, (count(*) FILTER (WHERE month = 99))::BIGINT AS code_99_rows FROM natality
UNION ALL SELECT 'state' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE state IS NULL)::BIGINT AS null_rows, (0)::BIGINT AS nan_rows, (0)::BIGINT AS code_99_rows FROM natality
UNION ALL SELECT 'is_male' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE is_male IS NULL)::BIGINT AS null_rows, (0)::BIGINT AS nan_rows, (0)::BIGINT AS code_99_rows FROM natality
UNION ALL SELECT 'plurality' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE plurality IS NULL)::BIGINT AS null_rows, (0)::BIGINT AS nan_rows, (count(*) FILTER (WHERE plurality = 99))::BIGINT AS code_99_rows FROM natality
UNION ALL SELECT 'weight_pounds' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE weight_pounds IS NULL)::BIGINT AS null_rows, (count(*) FILTER (WHERE isnan(weight_pounds)))::BIGINT AS nan_rows, (0)::BIGINT AS code_99_rows FROM natality
UNION ALL SELECT 'mother_age' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE mother_age IS NULL)::BIGINT AS null_rows, (0)::BIGINT AS nan_rows, (count(*) FILTER (WHERE mother_age = 99))::BIGINT AS code_99_rows FROM natality
UNION ALL SELECT 'father_age' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE father_age IS NULL)::BIGINT AS null_rows, (0)::BIGINT AS nan_rows, (count(*) FILTER (WHERE father_age = 99))::BIGINT AS code_99_rows FROM natality
UNION ALL SELECT 'gestation_weeks' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE gestation_weeks IS NULL)::BIGINT AS null_rows, (0)::BIGINT AS nan_rows, (count(*) FILTER (WHERE gestation_weeks = 99))::BIGINT AS code_99_rows FROM natality
UNION ALL SELECT 'weight_gain_pounds' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE weight_gain_pounds IS NULL)::BIGINT AS null_rows, (0)::BIGINT AS nan_rows, (count(*) FILTER (WHERE weight_gain_pounds = 99))::BIGINT AS code_99_rows FROM natality
UNION ALL SELECT 'apgar_5min' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE apgar_5min IS NULL)::BIGINT AS null_rows, (0)::BIGINT AS nan_rows, (count(*) FILTER (WHERE apgar_5min = 99))::BIGINT AS code_99_rows FROM natality
