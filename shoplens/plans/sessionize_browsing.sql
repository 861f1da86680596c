-- DuckDB: what sessionize_browsing returns, over the input tables registered as views.
WITH hits AS (SELECT td_ip, time::BIGINT AS t FROM user_browsing WHERE td_ip IS NOT NULL AND time <> 0),
flagged AS (
  SELECT td_ip, t, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > 1800 THEN 1 ELSE 0 END AS starts
  FROM hits WINDOW w AS (PARTITION BY td_ip ORDER BY t)),
numbered AS (
  SELECT td_ip, t, sum(starts) OVER (PARTITION BY td_ip ORDER BY t, starts DESC ROWS UNBOUNDED PRECEDING) AS session_no FROM flagged)
SELECT td_ip, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(min(t)) AS session_start, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(max(t)) AS session_end,
       count(*)::BIGINT AS hits
FROM numbered GROUP BY td_ip, session_no
