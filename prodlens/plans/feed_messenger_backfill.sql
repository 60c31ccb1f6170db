-- Sliced feed and messenger activity of every day from 2026-02-01 to 2026-03-31.
WITH f AS (SELECT DISTINCT * FROM feed_actions WHERE ts >= TIMESTAMP '2026-02-01' AND ts < TIMESTAMP '2026-04-01'),
c AS (SELECT DISTINCT * FROM chat_messages WHERE ts >= TIMESTAMP '2026-02-01' AND ts < TIMESTAMP '2026-04-01'),
prof AS (
  SELECT user_id, arg_max_null(os, updated_at) AS os, arg_max_null(gender, updated_at) AS gender, arg_max_null(age, updated_at) AS age
  FROM app_users GROUP BY user_id
), ud AS (
  SELECT user_id, day, CAST(sum(v) AS BIGINT) AS views, CAST(sum(l) AS BIGINT) AS likes,
         CAST(sum(s) AS BIGINT) AS messages_sent, CAST(sum(r) AS BIGINT) AS messages_received,
         count(DISTINCT to_u) AS users_sent, count(DISTINCT from_u) AS users_received
  FROM (
    SELECT user_id, CAST(ts AS DATE) AS day, CASE WHEN lower(trim(action)) = 'view' THEN 1 ELSE 0 END AS v,
           CASE WHEN lower(trim(action)) = 'like' THEN 1 ELSE 0 END AS l, 0 AS s, 0 AS r,
           NULL::BIGINT AS to_u, NULL::BIGINT AS from_u FROM f
    UNION ALL SELECT user_id, CAST(ts AS DATE), 0, 0, 1, 0, receiver_id, NULL FROM c
    UNION ALL SELECT receiver_id, CAST(ts AS DATE), 0, 0, 0, 1, NULL, user_id FROM c
  ) GROUP BY user_id, day
), a AS (
  SELECT ud.*, coalesce(lower(trim(p.os)), 'unknown') AS os, coalesce(CAST(p.gender AS VARCHAR), 'unknown') AS gender,
         CASE WHEN p.age IS NULL OR p.age < 10 OR p.age > 100 THEN 'unknown' WHEN p.age < 18 THEN '0-17'
              WHEN p.age < 25 THEN '18-24' WHEN p.age < 35 THEN '25-34' WHEN p.age < 45 THEN '35-44' ELSE '45+' END AS age
  FROM ud LEFT JOIN prof p USING (user_id)
), l AS (
  SELECT day, 'os' AS dimension, os AS dimension_value, views, likes, messages_sent, messages_received, users_sent, users_received FROM a
  UNION ALL SELECT day, 'gender', gender, views, likes, messages_sent, messages_received, users_sent, users_received FROM a
  UNION ALL SELECT day, 'age', age, views, likes, messages_sent, messages_received, users_sent, users_received FROM a
)
SELECT day AS event_date, dimension, dimension_value, CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(messages_sent) AS BIGINT) AS messages_sent, CAST(sum(messages_received) AS BIGINT) AS messages_received,
       CAST(sum(users_sent) AS BIGINT) AS users_sent, CAST(sum(users_received) AS BIGINT) AS users_received
FROM l GROUP BY ALL
