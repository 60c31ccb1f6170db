-- Store retention by day of life for payers and non-payers per channel.
WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY session_start, channel, device) AS rn FROM app_sessions
), u AS (
  SELECT user_id, CAST(session_start AS DATE) AS first_dt, channel,
         user_id IN (SELECT user_id FROM purchases) AS payer
  FROM s WHERE rn = 1 AND CAST(session_start AS DATE) + 13 <= DATE '2026-03-31'
), d AS (SELECT DISTINCT user_id, CAST(session_start AS DATE) AS d FROM app_sessions)
SELECT u.channel, u.payer, CAST(a.age AS INTEGER) AS age, count(*) AS users,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM d WHERE d.user_id = u.user_id AND d.d = u.first_dt + CAST(a.age AS INTEGER))) AS retained,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM d WHERE d.user_id = u.user_id AND d.d = u.first_dt + CAST(a.age AS INTEGER)))
         / count(*) AS retention
FROM u, range(0, 14) a(age) GROUP BY u.channel, u.payer, a.age
