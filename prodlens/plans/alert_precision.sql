-- Per band width and metric: runs of flagged 15-minute buckets that coincide with incidents, and incidents found.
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
), k AS (SELECT unnest([1.0, 1.5, 2.0, 2.5, 3.0])::DOUBLE AS width),
fl AS (SELECT width, metric, bucket FROM b, k WHERE n = 24 AND value IS NOT NULL AND (value < q1 - width * (q3 - q1) OR value > q3 + width * (q3 - q1))),
r AS (SELECT width, metric, min(bucket) AS lo, max(bucket) + INTERVAL 15 MINUTE AS hi FROM (
        SELECT *, bucket - INTERVAL 15 MINUTE * row_number() OVER (PARTITION BY width, metric ORDER BY bucket) AS run FROM fl) GROUP BY width, metric, run),
i AS (SELECT incident_id, m.metric, started_at AS s, greatest(started_at, coalesce(ended_at, started_at)) AS e FROM incidents
      JOIN (VALUES ('feed', 'users'), ('feed', 'views'), ('feed', 'likes'), ('feed', 'ctr'), ('messenger', 'messages')) m(service, metric)
      ON lower(trim(incidents.service)) = m.service),
a AS (SELECT width, metric, count(*) AS alerts, count(*) FILTER (WHERE EXISTS (
        SELECT 1 FROM i WHERE i.metric = r.metric AND i.s < r.hi AND i.e >= r.lo)) AS matched FROM r GROUP BY ALL),
d AS (SELECT width, metric, count(*) AS incidents, count(*) FILTER (WHERE EXISTS (
        SELECT 1 FROM r WHERE r.width = k.width AND i.metric = r.metric AND i.s < r.hi AND i.e >= r.lo)) AS found FROM i, k GROUP BY ALL)
SELECT width, metric, coalesce(alerts, 0) AS alerts, coalesce(matched, 0) AS matched, matched / nullif(alerts, 0) AS precision,
       coalesce(incidents, 0) AS incidents, coalesce(found, 0) AS found
FROM (SELECT DISTINCT metric FROM b) CROSS JOIN k LEFT JOIN a USING (width, metric) LEFT JOIN d USING (width, metric)
