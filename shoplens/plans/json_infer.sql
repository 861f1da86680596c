-- DuckDB: what json_infer returns, over the input tables registered as views.
SELECT CASE WHEN (CASE WHEN json_valid(record) THEN json_type(record) END = 'OBJECT') THEN json_extract_string(record, '$.apgar_5min') END AS apgar_5min,
       CASE WHEN (CASE WHEN json_valid(record) THEN json_type(record) END = 'OBJECT') THEN json_extract_string(record, '$.father_age') END AS father_age,
       CASE WHEN (CASE WHEN json_valid(record) THEN json_type(record) END = 'OBJECT') THEN json_extract_string(record, '$.gestation_weeks') END AS gestation_weeks,
       CASE WHEN (CASE WHEN json_valid(record) THEN json_type(record) END = 'OBJECT') THEN json_extract_string(record, '$.mother_age') END AS mother_age,
       CASE WHEN (CASE WHEN json_valid(record) THEN json_type(record) END = 'OBJECT') THEN json_extract_string(record, '$.weight_gain_pounds') END AS weight_gain_pounds,
       CASE WHEN (CASE WHEN json_valid(record) THEN json_type(record) END = 'OBJECT') THEN json_extract_string(record, '$.weight_pounds') END AS weight_pounds,
       CASE WHEN (CASE WHEN json_valid(record) THEN json_type(record) END = 'OBJECT') THEN NULL ELSE record END AS corrupt_record
FROM natality_json
