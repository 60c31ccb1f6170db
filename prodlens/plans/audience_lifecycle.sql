-- Weekly new, retained, returned and churned feed users.
WITH uw AS (SELECT DISTINCT user_id, CAST(date_trunc('week', ts) AS DATE) AS week FROM feed_actions),
firsts AS (SELECT user_id, min(week) AS fw FROM uw GROUP BY user_id),
b AS (SELECT min(week) AS lo, max(week) AS hi FROM uw),
weeks AS (SELECT CAST(w AS DATE) AS week FROM b, generate_series(b.lo, b.hi, INTERVAL 7 DAY) g(w)),
st AS (
  SELECT w.week,
    (SELECT count(*) FROM uw JOIN firsts USING (user_id) WHERE uw.week = w.week AND firsts.fw = w.week) AS new,
    (SELECT count(*) FROM uw a JOIN uw p ON a.user_id = p.user_id AND p.week = w.week - 7 WHERE a.week = w.week) AS retained,
    (SELECT count(*) FROM uw a JOIN firsts f USING (user_id)
      WHERE a.week = w.week AND f.fw < w.week
        AND NOT EXISTS (SELECT 1 FROM uw p WHERE p.user_id = a.user_id AND p.week = w.week - 7)) AS returned,
    (SELECT count(*) FROM uw p WHERE p.week = w.week - 7
        AND NOT EXISTS (SELECT 1 FROM uw a WHERE a.user_id = p.user_id AND a.week = w.week)) AS churned
  FROM weeks w
)
SELECT week, new, retained, returned, churned, new + retained + returned AS active FROM st
