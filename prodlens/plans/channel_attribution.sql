-- Orders and revenue credited to channels by first, last and equal touch within 30 days, against ad spend.
WITH o AS (SELECT order_id, any_value(user_id) AS user_id, any_value(ts) AS ts, coalesce(any_value(revenue), 0) AS revenue FROM purchases GROUP BY order_id),
t AS (SELECT o.order_id, o.revenue, s.channel, count(*) OVER (PARTITION BY o.order_id) AS n,
             row_number() OVER (PARTITION BY o.order_id ORDER BY s.session_start, s.channel) AS up,
             row_number() OVER (PARTITION BY o.order_id ORDER BY s.session_start DESC, s.channel) AS down
      FROM o JOIN (SELECT DISTINCT * FROM app_sessions) s ON s.user_id = o.user_id AND s.session_start BETWEEN o.ts - INTERVAL 30 DAY AND o.ts),
m AS (SELECT unnest(['first', 'last', 'linear']) AS model),
c AS (SELECT model, channel, sum(w) AS orders, sum(w * revenue) AS revenue FROM (
        SELECT model, channel, revenue, CASE model WHEN 'first' THEN (up = 1)::INT WHEN 'last' THEN (down = 1)::INT ELSE 1.0 / n END AS w FROM t, m
        UNION ALL SELECT model, 'none', revenue, 1 FROM o, m WHERE order_id NOT IN (SELECT order_id FROM t)) WHERE w > 0 GROUP BY ALL),
s AS (SELECT model, channel, sum(costs) AS spend FROM (SELECT DISTINCT * FROM ad_costs), m GROUP BY ALL)
SELECT model, channel, coalesce(orders, 0)::DOUBLE AS orders, coalesce(revenue, 0) AS revenue, spend, coalesce(revenue, 0) / nullif(spend, 0) AS roas
FROM c FULL JOIN s USING (model, channel)
