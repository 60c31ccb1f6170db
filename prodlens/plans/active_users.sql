-- Distinct active feed users per grain, period and country, plus country 'all'.
WITH days AS (
  SELECT DISTINCT user_id, country, CAST(ts AS DATE) AS d FROM feed_actions
), periods AS (
  SELECT 'day' AS grain, d AS period_start, country, user_id FROM days
  UNION ALL SELECT 'week', CAST(date_trunc('week', d) AS DATE), country, user_id FROM days
  UNION ALL SELECT 'month', CAST(date_trunc('month', d) AS DATE), country, user_id FROM days
)
SELECT grain, period_start, country, count(DISTINCT user_id) AS active_users
FROM periods GROUP BY grain, period_start, country
UNION ALL
SELECT grain, period_start, 'all', count(DISTINCT user_id) FROM periods GROUP BY grain, period_start
