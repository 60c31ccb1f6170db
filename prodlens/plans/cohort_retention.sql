-- Weekly first-activity cohorts: share active exactly n weeks later, n < 8.
WITH uw AS (SELECT DISTINCT user_id, CAST(date_trunc('week', ts) AS DATE) AS week FROM feed_actions),
c AS (SELECT user_id, min(week) AS cohort_week FROM uw GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week),
lastw AS (SELECT max(week) AS last_week FROM uw),
grid AS (
  SELECT s.cohort_week, s.cohort_size, a.age
  FROM sizes s, lastw, range(0, 8) a(age)
  WHERE s.cohort_week + CAST(a.age * 7 AS INTEGER) <= lastw.last_week
),
act AS (
  SELECT c.cohort_week, CAST(datediff('day', c.cohort_week, uw.week) / 7 AS INTEGER) AS age, count(*) AS active
  FROM uw JOIN c USING (user_id) GROUP BY 1, 2
)
SELECT g.cohort_week, CAST(g.age AS INTEGER) AS age, g.cohort_size, coalesce(a.active, 0) AS active,
       coalesce(a.active, 0) / g.cohort_size AS retention
FROM grid g LEFT JOIN act a ON a.cohort_week = g.cohort_week AND a.age = g.age
