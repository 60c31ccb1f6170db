-- Per day: users of only the feed, only the messenger (as sender), or both.
WITH f AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS day FROM feed_actions),
m AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS day FROM chat_messages),
u AS (
  SELECT coalesce(f.day, m.day) AS day, f.user_id IS NOT NULL AS in_f, m.user_id IS NOT NULL AS in_m
  FROM f FULL OUTER JOIN m ON f.user_id = m.user_id AND f.day = m.day
)
SELECT day, count(*) FILTER (WHERE in_f AND NOT in_m) AS feed_only,
       count(*) FILTER (WHERE in_m AND NOT in_f) AS messenger_only,
       count(*) FILTER (WHERE in_f AND in_m) AS both,
       count(*) AS total
FROM u GROUP BY day
