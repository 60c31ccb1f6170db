-- Daily feed dashboard rows in total and per os, source and country.
WITH f AS (
  SELECT DISTINCT * FROM feed_actions
  WHERE ts >= TIMESTAMP '2026-02-01' AND ts < TIMESTAMP '2026-04-01'
), n AS (
  SELECT CAST(ts AS DATE) AS event_date, user_id, lower(trim(action)) AS action, lower(trim(os)) AS os,
         source, country FROM f
), s AS (
  SELECT event_date, user_id, action, 'total' AS slice_type, 'all' AS slice_value FROM n
  UNION ALL SELECT event_date, user_id, action, 'os', coalesce(os, 'unknown') FROM n
  UNION ALL SELECT event_date, user_id, action, 'source', coalesce(source, 'unknown') FROM n
  UNION ALL SELECT event_date, user_id, action, 'country', coalesce(country, 'unknown') FROM n
)
SELECT event_date, slice_type, slice_value, count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes,
       CASE WHEN count(*) FILTER (WHERE action = 'view') > 0 THEN
         count(*) FILTER (WHERE action = 'like') / count(*) FILTER (WHERE action = 'view') END AS ctr
FROM s GROUP BY ALL
