WITH visits AS (SELECT DISTINCT user_id, session_start, channel FROM app_sessions),
orders AS (SELECT order_id, any_value(user_id) AS user_id, any_value(ts) AS ts, coalesce(max(revenue), 0) AS revenue
           FROM purchases GROUP BY order_id),
owned AS (
  SELECT v.*, o.revenue FROM orders o JOIN visits v
    ON v.user_id = o.user_id AND v.session_start <= o.ts AND v.session_start > o.ts - INTERVAL 24 HOUR
  QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY v.session_start DESC, v.channel) = 1
),
sold AS (SELECT user_id, session_start, channel, count(*) AS orders, sum(revenue) AS revenue FROM owned GROUP BY ALL)
SELECT date_trunc('hour', session_start) AS hour, channel, count(*) AS visits, count(orders) AS converted,
       count(orders) / count(*) AS conversion, coalesce(sum(orders), 0)::BIGINT AS orders, coalesce(sum(revenue), 0) AS revenue
FROM visits LEFT JOIN sold USING (user_id, session_start, channel) GROUP BY ALL
