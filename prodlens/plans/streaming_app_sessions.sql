WITH actions AS (
  SELECT user_id, ts, (lower(trim(action)) = 'view')::INT AS v, (lower(trim(action)) = 'like')::INT AS l, 0 AS m
  FROM (SELECT DISTINCT * FROM feed_actions)
  UNION ALL SELECT user_id, ts, 0, 0, 1 FROM (SELECT DISTINCT * FROM chat_messages)
), marked AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) >= INTERVAL 30 MINUTE, true) AS starts FROM actions
), numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM marked
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, sum(v)::BIGINT AS views, sum(l)::BIGINT AS likes,
       sum(m)::BIGINT AS messages
FROM numbered GROUP BY user_id, session
