-- DuckDB: the declared layout of each typed table, with the rows it is filled with (the click-log
-- tables stay empty).
WITH layout(table_name, position, column_name, data_type) AS (VALUES
  ('ratings', 1, 'customer_id', 'int'), ('ratings', 2, 'product_id', 'int'), ('ratings', 3, 'recommend_level', 'int'),
  ('recommendations', 1, 'customer_id', 'int'), ('recommendations', 2, 'product_id', 'int'),
  ('recommendations', 3, 'prediction', 'float'),
  ('recommendations_text_ids', 1, 'customer_id', 'string'), ('recommendations_text_ids', 2, 'product_id', 'string'),
  ('recommendations_text_ids', 3, 'prediction', 'float'),
  ('regression_input', 1, 'weight_pounds', 'double'), ('regression_input', 2, 'mother_age', 'bigint'),
  ('regression_input', 3, 'father_age', 'bigint'), ('regression_input', 4, 'gestation_weeks', 'bigint'),
  ('regression_input', 5, 'weight_gain_pounds', 'bigint'), ('regression_input', 6, 'apgar_5min', 'bigint'),
  ('browsing_history', 1, 'time', 'int'), ('browsing_history', 2, 'td_referrer', 'string'),
  ('browsing_history', 3, 'td_path', 'string'), ('browsing_history', 4, 'td_url', 'string'),
  ('user_browsing_history', 1, 'time', 'int'), ('user_browsing_history', 2, 'td_ip', 'string'),
  ('user_browsing_history', 3, 'td_user_agent', 'string'), ('user_browsing_history', 4, 'td_referrer', 'string'),
  ('user_browsing_history', 5, 'td_path', 'string'), ('user_browsing_history', 6, 'td_url', 'string')),
counts(table_name, n) AS (
  SELECT 'ratings', count(*) FROM reviews WHERE customer_id <> 0 AND recommend_level IS NOT NULL
  UNION ALL SELECT 'recommendations', count(*) FROM prior_recs
  UNION ALL SELECT 'recommendations_text_ids', count(*) FROM prior_recs
  UNION ALL SELECT 'regression_input', count(*) FROM natality
    WHERE weight_pounds IS NOT NULL AND mother_age IS NOT NULL AND father_age IS NOT NULL
      AND gestation_weeks IS NOT NULL AND weight_gain_pounds IS NOT NULL AND apgar_5min IS NOT NULL
  UNION ALL SELECT 'browsing_history', 0
  UNION ALL SELECT 'user_browsing_history', 0)
SELECT l.table_name, l.position::INTEGER AS position, l.column_name, l.data_type, c.n::BIGINT AS rows
FROM layout l JOIN counts c ON c.table_name = l.table_name
