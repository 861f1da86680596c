-- DuckDB: what find_hidden_chars returns, over the input tables registered as views.
WITH lines AS (
  SELECT review_id, unnest(string_split(review_text, chr(10))) AS line,
         unnest(generate_series(0, len(string_split(review_text, chr(10))) - 1)) AS line_no
  FROM reviews WHERE review_text IS NOT NULL)
SELECT review_id, line_no::INTEGER AS line_no, line FROM lines
WHERE regexp_matches(line, '[\x{2000}-\x{2FFF}]')
