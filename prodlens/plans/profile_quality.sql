-- Per feed column: rows, nulls, null share and distinct values; '*' for whole rows.
WITH t AS (SELECT count(*) AS n FROM feed_actions),
cols AS (
  SELECT 'user_id' AS col, count(user_id) AS nn, count(DISTINCT user_id) AS d FROM feed_actions
  UNION ALL SELECT 'post_id', count(post_id), count(DISTINCT post_id) FROM feed_actions
  UNION ALL SELECT 'action', count(action), count(DISTINCT action) FROM feed_actions
  UNION ALL SELECT 'ts', count(ts), count(DISTINCT ts) FROM feed_actions
  UNION ALL SELECT 'os', count(os), count(DISTINCT os) FROM feed_actions
  UNION ALL SELECT 'source', count(source), count(DISTINCT source) FROM feed_actions
  UNION ALL SELECT 'country', count(country), count(DISTINCT country) FROM feed_actions
  UNION ALL SELECT 'city', count(city), count(DISTINCT city) FROM feed_actions
  UNION ALL SELECT 'age', count(age), count(DISTINCT age) FROM feed_actions
  UNION ALL SELECT 'gender', count(gender), count(DISTINCT gender) FROM feed_actions
)
SELECT col AS "column", n AS rows, n - nn AS nulls, CASE WHEN n > 0 THEN (n - nn) / n ELSE 0 END AS null_share,
       d AS distinct_values
FROM cols, t
UNION ALL
SELECT '*', n, 0, 0.0, (SELECT count(*) FROM (SELECT DISTINCT * FROM feed_actions)) FROM t
