-- Revenue minus acquisition cost per channel, region and device (rank 1 = lowest profit).
WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY session_start, channel, device) AS rn FROM app_sessions
), p AS (
  SELECT user_id, CAST(session_start AS DATE) AS first_dt, channel, coalesce(region, 'unknown') AS region, device
  FROM s WHERE rn = 1
), newu AS (SELECT first_dt, channel, count(*) AS n FROM p GROUP BY ALL),
c AS (SELECT dt, channel, max(costs) AS spend FROM ad_costs GROUP BY ALL),
uc AS (
  SELECT p.*, coalesce(c.spend / newu.n, 0.0) AS cost FROM p
  JOIN newu USING (first_dt, channel) LEFT JOIN c ON c.dt = p.first_dt AND c.channel = p.channel
  WHERE p.first_dt + 13 <= DATE '2026-03-31'
), o AS (
  SELECT order_id, any_value(user_id) AS user_id, any_value(ts) AS ts, coalesce(max(revenue), 0) AS revenue
  FROM purchases GROUP BY order_id
), ur AS (
  SELECT uc.*, coalesce((SELECT sum(o.revenue) FROM o WHERE o.user_id = uc.user_id
      AND datediff('day', uc.first_dt, CAST(o.ts AS DATE)) BETWEEN 0 AND 13), 0.0) AS revenue
  FROM uc
), l AS (
  SELECT 'channel' AS dimension, channel AS value, revenue, cost FROM ur
  UNION ALL SELECT 'region', region, revenue, cost FROM ur
  UNION ALL SELECT 'device', device, revenue, cost FROM ur
), a AS (
  SELECT dimension, value, count(*) AS users, sum(revenue) AS revenue, sum(cost) AS cost,
         sum(revenue) - sum(cost) AS profit FROM l GROUP BY ALL
)
SELECT dimension, value, users, revenue, cost, profit,
       CAST(rank() OVER (PARTITION BY dimension ORDER BY profit) AS INTEGER) AS rank
FROM a
