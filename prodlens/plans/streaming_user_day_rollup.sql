-- Per user and day: views, likes, messages sent and received (repeats once).
WITH f AS (SELECT DISTINCT * FROM feed_actions), c AS (SELECT DISTINCT * FROM chat_messages),
a AS (
  SELECT user_id, CAST(ts AS DATE) AS day, CASE WHEN lower(trim(action)) = 'view' THEN 1 ELSE 0 END AS v,
         CASE WHEN lower(trim(action)) = 'like' THEN 1 ELSE 0 END AS l, 0 AS s, 0 AS r FROM f
  UNION ALL SELECT user_id, CAST(ts AS DATE), 0, 0, 1, 0 FROM c
  UNION ALL SELECT receiver_id, CAST(ts AS DATE), 0, 0, 0, 1 FROM c
)
SELECT user_id, day, CAST(sum(v) AS BIGINT) AS views, CAST(sum(l) AS BIGINT) AS likes,
       CAST(sum(s) AS BIGINT) AS messages_sent, CAST(sum(r) AS BIGINT) AS messages_received
FROM a GROUP BY user_id, day
