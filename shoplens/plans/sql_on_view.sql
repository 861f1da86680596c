-- DuckDB: what sql_on_view returns, over the input tables registered as views.
SELECT * FROM natality WHERE weight_pounds IS NOT NULL AND mother_age IS NOT NULL AND father_age IS NOT NULL AND gestation_weeks IS NOT NULL
