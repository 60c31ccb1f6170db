-- LTV, CAC, ROI and payback age per channel and day of life.
WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY session_start, channel, device) AS rn FROM app_sessions
), u AS (
  SELECT user_id, CAST(session_start AS DATE) AS first_dt, channel FROM s
  WHERE rn = 1 AND CAST(session_start AS DATE) + 13 <= DATE '2026-03-31'
), o AS (
  SELECT order_id, any_value(user_id) AS user_id, any_value(ts) AS ts, coalesce(max(revenue), 0) AS revenue
  FROM purchases GROUP BY order_id
), sizes AS (SELECT channel, count(*) AS users FROM u GROUP BY channel),
rev AS (
  SELECT u.channel, datediff('day', u.first_dt, CAST(o.ts AS DATE)) AS age, sum(o.revenue) AS r
  FROM o JOIN u USING (user_id) GROUP BY ALL
), spend AS (
  SELECT d.channel, sum(c.spend) AS spend
  FROM (SELECT DISTINCT first_dt, channel FROM u) d
  JOIN (SELECT dt, channel, max(costs) AS spend FROM ad_costs GROUP BY ALL) c
    ON c.dt = d.first_dt AND c.channel = d.channel
  GROUP BY d.channel
), g AS (
  SELECT s.channel, CAST(a.age AS INTEGER) AS age, s.users,
         coalesce((SELECT sum(r) FROM rev WHERE rev.channel = s.channel AND rev.age BETWEEN 0 AND a.age), 0.0) / s.users AS ltv,
         sp.spend / s.users AS cac
  FROM sizes s CROSS JOIN range(0, 14) a(age) LEFT JOIN spend sp ON sp.channel = s.channel
), r AS (SELECT *, CASE WHEN cac <> 0 THEN ltv / cac END AS roi FROM g)
SELECT channel, age, users, ltv, cac, roi,
       CAST(min(CASE WHEN roi >= 1 THEN age END) OVER (PARTITION BY channel) AS INTEGER) AS payback_age
FROM r
