-- Cumulative revenue per user by day of life per channel and first-visit week.
WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY session_start, channel, device) AS rn FROM app_sessions
), u AS (
  SELECT user_id, CAST(session_start AS DATE) AS first_dt, channel,
         CAST(date_trunc('week', session_start) AS DATE) AS cohort_week
  FROM s WHERE rn = 1 AND CAST(session_start AS DATE) + 13 <= DATE '2026-03-31'
), o AS (
  SELECT order_id, any_value(user_id) AS user_id, any_value(ts) AS ts, coalesce(max(revenue), 0) AS revenue
  FROM purchases GROUP BY order_id
), sizes AS (SELECT channel, cohort_week, count(*) AS users FROM u GROUP BY ALL),
rev AS (
  SELECT u.channel, u.cohort_week, datediff('day', u.first_dt, CAST(o.ts AS DATE)) AS age, sum(o.revenue) AS r
  FROM o JOIN u USING (user_id) GROUP BY ALL
), grid AS (SELECT s.*, a.age FROM sizes s, range(0, 14) a(age))
SELECT g.channel, g.cohort_week, CAST(g.age AS INTEGER) AS age, g.users,
       coalesce((SELECT sum(r) FROM rev WHERE rev.channel = g.channel AND rev.cohort_week = g.cohort_week
                 AND rev.age BETWEEN 0 AND g.age), 0.0) AS revenue,
       coalesce((SELECT sum(r) FROM rev WHERE rev.channel = g.channel AND rev.cohort_week = g.cohort_week
                 AND rev.age BETWEEN 0 AND g.age), 0.0) / g.users AS ltv
FROM grid g
