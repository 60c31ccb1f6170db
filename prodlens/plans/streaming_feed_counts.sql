-- Views and likes per 15-minute window and os over the whole table (repeats counted).
SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS window_start, coalesce(lower(trim(os)), 'unknown') AS os,
       lower(trim(action)) AS action, count(*) AS count
FROM feed_actions WHERE lower(trim(action)) IN ('view', 'like') GROUP BY ALL
