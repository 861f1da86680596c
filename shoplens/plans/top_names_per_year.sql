-- DuckDB: what top_names_per_year returns, over the input tables registered as views.
SELECT year, sex, name_rank::INTEGER AS name_rank, name, births FROM (
  SELECT *, row_number() OVER (PARTITION BY year, sex ORDER BY births DESC, name) AS name_rank FROM (SELECT split_part(replace(line, chr(13), ''), ',', 1) AS name, split_part(replace(line, chr(13), ''), ',', 2) AS sex,
        split_part(replace(line, chr(13), ''), ',', 3)::INTEGER AS births,
        regexp_extract(file_name, 'yob(\d{4})\.txt', 1)::INTEGER AS year
 FROM name_files WHERE replace(line, chr(13), '') <> '') n)
WHERE name_rank <= 5
