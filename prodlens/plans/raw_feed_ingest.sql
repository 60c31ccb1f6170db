-- Valid, normalised, de-duplicated feed rows with their event date.
WITH n AS (
  SELECT user_id, post_id, lower(trim(action)) AS action, ts, lower(trim(os)) AS os, lower(trim(source)) AS source,
         country, city, CASE WHEN age BETWEEN 10 AND 100 THEN age END AS age, gender
  FROM feed_actions
)
SELECT DISTINCT *, CAST(ts AS DATE) AS event_date FROM n
WHERE user_id IS NOT NULL AND post_id IS NOT NULL AND ts IS NOT NULL AND action IN ('view', 'like')
  AND ts >= TIMESTAMP '2026-02-01' AND ts < TIMESTAMP '2026-04-01'
