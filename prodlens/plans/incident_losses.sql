-- Activity, orders and revenue during each incident against the same hours of up to four earlier weeks.
WITH i AS (SELECT incident_id, lower(trim(service)) AS service, w, started_at - w * INTERVAL 7 DAY AS lo, ended_at - w * INTERVAL 7 DAY AS hi
           FROM incidents, range(5) r(w) WHERE started_at >= TIMESTAMP '2026-02-01' AND ended_at > started_at AND ended_at <= TIMESTAMP '2026-04-01'
           AND started_at - w * INTERVAL 7 DAY >= TIMESTAMP '2026-02-01'),
f AS (SELECT DISTINCT * FROM feed_actions), c AS (SELECT DISTINCT * FROM chat_messages),
o AS (SELECT order_id, any_value(ts) AS ts, coalesce(any_value(revenue), 0) AS revenue FROM purchases GROUP BY order_id),
v AS (SELECT incident_id, service, w, 'users' AS metric, count(DISTINCT user_id)::DOUBLE AS v FROM i LEFT JOIN f ON ts >= lo AND ts < hi GROUP BY ALL
      UNION ALL SELECT incident_id, service, w, 'views', count(*) FILTER (WHERE lower(trim(action)) = 'view') FROM i LEFT JOIN f ON ts >= lo AND ts < hi GROUP BY ALL
      UNION ALL SELECT incident_id, service, w, 'likes', count(*) FILTER (WHERE lower(trim(action)) = 'like') FROM i LEFT JOIN f ON ts >= lo AND ts < hi GROUP BY ALL
      UNION ALL SELECT incident_id, service, w, 'messages', count(user_id) FROM i LEFT JOIN c ON ts >= lo AND ts < hi GROUP BY ALL
      UNION ALL SELECT incident_id, service, w, 'orders', count(order_id) FROM i LEFT JOIN o ON ts >= lo AND ts < hi GROUP BY ALL
      UNION ALL SELECT incident_id, service, w, 'revenue', coalesce(sum(revenue), 0) FROM i LEFT JOIN o ON ts >= lo AND ts < hi GROUP BY ALL),
a AS (SELECT incident_id, service, metric, sum(v) FILTER (WHERE w = 0) AS actual, (count(*) FILTER (WHERE w > 0))::INT AS weeks, avg(v) FILTER (WHERE w > 0) AS expected FROM v GROUP BY ALL)
SELECT *, expected - actual AS lost, (expected - actual) / nullif(expected, 0) AS lost_share FROM a
