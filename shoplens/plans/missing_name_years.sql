-- DuckDB: what missing_name_years returns, over the input tables registered as views.
WITH years AS (SELECT DISTINCT regexp_extract(file_name, 'yob(\d{4})\.txt', 1)::INTEGER AS year FROM name_files)
SELECT g.year::INTEGER AS year FROM
  (SELECT unnest(generate_series((SELECT min(year) FROM years) + 1, (SELECT max(year) FROM years) - 1)) AS year) g
WHERE g.year NOT IN (SELECT year FROM years)
