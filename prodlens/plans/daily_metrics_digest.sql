-- Metrics of 2026-03-31 with change against 1 and 7 days before and the 7-day mean.
WITH f AS (SELECT DISTINCT * FROM feed_actions), c AS (SELECT DISTINCT * FROM chat_messages),
cal AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2026-03-24', DATE '2026-03-31', INTERVAL 1 DAY) g(d)),
m AS (
  SELECT cal.day,
    CAST((SELECT count(DISTINCT user_id) FROM f WHERE CAST(ts AS DATE) = cal.day) AS DOUBLE) AS dau,
    CAST((SELECT count(*) FROM f WHERE CAST(ts AS DATE) = cal.day AND lower(trim(action)) = 'view') AS DOUBLE) AS views,
    CAST((SELECT count(*) FROM f WHERE CAST(ts AS DATE) = cal.day AND lower(trim(action)) = 'like') AS DOUBLE) AS likes,
    CAST((SELECT count(*) FROM c WHERE CAST(ts AS DATE) = cal.day) AS DOUBLE) AS messages,
    CAST((SELECT count(DISTINCT user_id) FROM c WHERE CAST(ts AS DATE) = cal.day) AS DOUBLE) AS senders
  FROM cal
), l AS (
  SELECT day, 'dau' AS metric, dau AS v FROM m UNION ALL SELECT day, 'views', views FROM m
  UNION ALL SELECT day, 'likes', likes FROM m
  UNION ALL SELECT day, 'ctr', CASE WHEN views > 0 THEN likes / views END FROM m
  UNION ALL SELECT day, 'messages', messages FROM m UNION ALL SELECT day, 'senders', senders FROM m
), w AS (
  SELECT metric,
    max(v) FILTER (WHERE day = DATE '2026-03-31') AS value,
    max(v) FILTER (WHERE day = DATE '2026-03-30') AS value_1d,
    max(v) FILTER (WHERE day = DATE '2026-03-24') AS value_7d,
    avg(v) FILTER (WHERE day > DATE '2026-03-24') AS mean_7d
  FROM l GROUP BY metric
)
SELECT DATE '2026-03-31' AS report_date, metric, value, value_1d, value_7d,
       CASE WHEN value_1d <> 0 THEN value / value_1d - 1 END AS change_1d,
       CASE WHEN value_7d <> 0 THEN value / value_7d - 1 END AS change_7d, mean_7d
FROM w
