-- DuckDB: per catalogue stay, ratings given, distinct raters and mean rating.
WITH per_stay AS (
  SELECT trim(accoId) AS id, count(*) AS n, count(DISTINCT trim(userId)) AS users, avg(rating) AS a
  FROM acco_ratings WHERE rating IS NOT NULL GROUP BY 1)
SELECT s.id, s.title, s.city, coalesce(p.n, 0)::BIGINT AS ratings, coalesce(p.users, 0)::BIGINT AS users,
       round(p.a, 6) AS avg_rating
FROM accommodations s LEFT JOIN per_stay p ON p.id = s.id
