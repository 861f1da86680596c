-- DuckDB: what name_totals_by_year returns, over the input tables registered as views.
SELECT year, sex, sum(births)::BIGINT AS births, count(DISTINCT name)::BIGINT AS names FROM (SELECT split_part(replace(line, chr(13), ''), ',', 1) AS name, split_part(replace(line, chr(13), ''), ',', 2) AS sex,
        split_part(replace(line, chr(13), ''), ',', 3)::INTEGER AS births,
        regexp_extract(file_name, 'yob(\d{4})\.txt', 1)::INTEGER AS year
 FROM name_files WHERE replace(line, chr(13), '') <> '') n GROUP BY year, sex
