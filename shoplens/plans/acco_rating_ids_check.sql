-- DuckDB: what acco_rating_ids_check returns, over the input tables registered as views.
WITH flagged AS (
  SELECT r.userId, r.accoId, r.rating, r.rated_at,
         CASE WHEN NOT (coalesce(regexp_full_match(trim(r.userId), '[0-9]+'), false) AND length(ltrim(trim(r.userId), '0')) <= 10 AND (CASE WHEN regexp_full_match(trim(r.userId), '[0-9]+') AND length(ltrim(trim(r.userId), '0')) <= 10 THEN coalesce(TRY_CAST(nullif(ltrim(trim(r.userId), '0'), '') AS BIGINT), 0) END) <= 2147483647) THEN 'bad_user_id'
              WHEN NOT (coalesce(regexp_full_match(trim(r.accoId), '[0-9]+'), false) AND length(ltrim(trim(r.accoId), '0')) <= 10 AND (CASE WHEN regexp_full_match(trim(r.accoId), '[0-9]+') AND length(ltrim(trim(r.accoId), '0')) <= 10 THEN coalesce(TRY_CAST(nullif(ltrim(trim(r.accoId), '0'), '') AS BIGINT), 0) END) <= 2147483647) THEN 'bad_acco_id'
              WHEN NOT EXISTS (SELECT 1 FROM accommodations a WHERE a.id = trim(r.accoId)) THEN 'unknown_acco'
              WHEN r.rating IS NULL THEN 'null_rating' END AS reason
  FROM acco_ratings r)
SELECT * FROM flagged WHERE reason IS NOT NULL
