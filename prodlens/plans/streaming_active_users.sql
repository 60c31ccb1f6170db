-- Hourly distinct feed, messenger and overall active users.
WITH u AS (
  SELECT date_trunc('hour', ts) AS hour, user_id, 1 AS f, 0 AS m FROM feed_actions
  UNION ALL SELECT date_trunc('hour', ts), user_id, 0, 1 FROM chat_messages
), p AS (SELECT hour, user_id, max(f) AS f, max(m) AS m FROM u GROUP BY ALL)
SELECT hour, CAST(sum(f) AS BIGINT) AS feed_users, CAST(sum(m) AS BIGINT) AS messenger_users, count(*) AS users
FROM p GROUP BY hour
