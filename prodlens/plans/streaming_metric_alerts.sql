-- Batch metric alerts restricted to buckets closed 72 hours before the greatest event time.
WITH f AS (SELECT DISTINCT * FROM feed_actions), c AS (SELECT DISTINCT * FROM chat_messages),
cal AS (SELECT b AS bucket FROM generate_series(TIMESTAMP '2026-02-01', TIMESTAMP '2026-03-31 23:45:00', INTERVAL 15 MINUTE) g(b)),
fa AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS bucket, count(DISTINCT user_id) AS users,
         count(*) FILTER (WHERE lower(trim(action)) = 'view') AS views,
         count(*) FILTER (WHERE lower(trim(action)) = 'like') AS likes
  FROM f WHERE ts >= TIMESTAMP '2026-02-01' AND ts < TIMESTAMP '2026-04-01' GROUP BY 1
), ca AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS bucket, count(*) AS messages, count(DISTINCT user_id) AS senders
  FROM c WHERE ts >= TIMESTAMP '2026-02-01' AND ts < TIMESTAMP '2026-04-01' GROUP BY 1
), g AS (
  SELECT cal.bucket, CAST(coalesce(users, 0) AS DOUBLE) AS users, CAST(coalesce(views, 0) AS DOUBLE) AS views,
         CAST(coalesce(likes, 0) AS DOUBLE) AS likes, CAST(coalesce(messages, 0) AS DOUBLE) AS messages,
         CAST(coalesce(senders, 0) AS DOUBLE) AS senders
  FROM cal LEFT JOIN fa USING (bucket) LEFT JOIN ca USING (bucket)
), l AS (
  SELECT bucket, 'users' AS metric, users AS value FROM g UNION ALL SELECT bucket, 'views', views FROM g
  UNION ALL SELECT bucket, 'likes', likes FROM g
  UNION ALL SELECT bucket, 'ctr', CASE WHEN views > 0 THEN likes / views END FROM g
  UNION ALL SELECT bucket, 'messages', messages FROM g UNION ALL SELECT bucket, 'senders', senders FROM g
), b AS (
  SELECT bucket, metric, value,
         count(value) OVER w AS n,
         quantile_cont(value, 0.25) OVER w AS q1, quantile_cont(value, 0.75) OVER w AS q3
  FROM l WHERE metric IN ('users', 'views', 'likes', 'ctr', 'messages')
  WINDOW w AS (PARTITION BY metric ORDER BY bucket ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
SELECT metric, bucket, value, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
FROM b, (SELECT greatest((SELECT max(ts) FROM feed_actions), (SELECT max(ts) FROM chat_messages)) AS mx) t
WHERE bucket + INTERVAL 15 MINUTE <= t.mx - INTERVAL 72 HOUR AND n = 24 AND value IS NOT NULL AND (value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1))
