-- Share of each channel's new users with a first purchase by day of life.
WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY session_start, channel, device) AS rn FROM app_sessions
), u AS (
  SELECT user_id, CAST(session_start AS DATE) AS first_dt, channel FROM s
  WHERE rn = 1 AND CAST(session_start AS DATE) + 13 <= DATE '2026-03-31'
), f AS (SELECT user_id, CAST(min(ts) AS DATE) AS fo FROM purchases GROUP BY user_id),
ua AS (SELECT u.*, datediff('day', u.first_dt, f.fo) AS cage FROM u LEFT JOIN f USING (user_id))
SELECT channel, CAST(a.age AS INTEGER) AS age, count(*) AS users,
       count(*) FILTER (WHERE cage BETWEEN 0 AND a.age) AS converted,
       count(*) FILTER (WHERE cage BETWEEN 0 AND a.age) / count(*) AS conversion
FROM ua, range(0, 14) a(age) GROUP BY channel, a.age
