-- DuckDB: what assemble_features returns, over the input tables registered as views.
SELECT weight_pounds AS label,
       [mother_age::DOUBLE, father_age::DOUBLE, gestation_weeks::DOUBLE, weight_gain_pounds::DOUBLE, apgar_5min::DOUBLE] AS features
FROM natality WHERE weight_pounds IS NOT NULL AND mother_age IS NOT NULL AND father_age IS NOT NULL AND gestation_weeks IS NOT NULL AND weight_gain_pounds IS NOT NULL AND apgar_5min IS NOT NULL
