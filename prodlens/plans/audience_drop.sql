-- Segment DAU on 2026-03-18 against the mean of the 7 days before it.
WITH f AS (
  SELECT user_id, CAST(ts AS DATE) AS day, source, country, coalesce(lower(trim(os)), 'unknown') AS os
  FROM feed_actions WHERE CAST(ts AS DATE) BETWEEN DATE '2026-03-11' AND DATE '2026-03-18'
), seg AS (
  SELECT day, user_id, 'source' AS dimension, source AS value FROM f
  UNION ALL SELECT day, user_id, 'country', country FROM f
  UNION ALL SELECT day, user_id, 'os', os FROM f
), daily AS (
  SELECT dimension, value, day, count(DISTINCT user_id) AS u FROM seg GROUP BY ALL
), per AS (
  SELECT dimension, value, sum(CASE WHEN day = DATE '2026-03-18' THEN u ELSE 0 END) AS dau_day,
         sum(CASE WHEN day < DATE '2026-03-18' THEN u ELSE 0 END) / 7.0 AS baseline_mean
  FROM daily GROUP BY ALL
), tot AS (
  SELECT count(DISTINCT user_id) FILTER (WHERE day = DATE '2026-03-18')
         - (SELECT count(*) FROM (SELECT DISTINCT day, user_id FROM f WHERE day < DATE '2026-03-18')) / 7.0 AS d
  FROM f
)
SELECT dimension, value, CAST(dau_day AS BIGINT) AS dau_day, baseline_mean,
       dau_day - baseline_mean AS delta,
       CASE WHEN tot.d <> 0 THEN (dau_day - baseline_mean) / tot.d END AS share,
       CAST(rank() OVER (PARTITION BY dimension ORDER BY dau_day - baseline_mean) AS INTEGER) AS rank
FROM per, tot
