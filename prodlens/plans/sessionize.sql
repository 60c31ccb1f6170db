-- Feed sessions per user split by 30 minutes of inactivity.
WITH f AS (SELECT DISTINCT * FROM feed_actions),
g AS (
  SELECT user_id, ts, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS prev FROM f
), s AS (
  SELECT user_id, ts,
         sum(CASE WHEN prev IS NULL OR ts - prev >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
           OVER (PARTITION BY user_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seq
  FROM g
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end,
       epoch_us(max(ts) - min(ts)) / 1e6 AS duration_s, count(*) AS actions
FROM s GROUP BY user_id, seq
