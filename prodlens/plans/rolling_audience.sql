-- Daily, trailing 7-day and 30-day feed audiences with stickiness.
WITH ud AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS day FROM feed_actions),
b AS (SELECT min(day) AS lo, max(day) AS hi FROM ud),
cal AS (SELECT CAST(d AS DATE) AS day, b.lo FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) g(d)),
m AS (
  SELECT cal.day, cal.lo,
    (SELECT count(*) FROM ud WHERE ud.day = cal.day) AS dau,
    (SELECT count(DISTINCT user_id) FROM ud WHERE ud.day BETWEEN cal.day - 6 AND cal.day) AS wau,
    (SELECT count(DISTINCT user_id) FROM ud WHERE ud.day BETWEEN cal.day - 29 AND cal.day) AS mau
  FROM cal
)
SELECT day, dau, wau, mau,
       CASE WHEN wau > 0 THEN dau / wau END AS sticky_7,
       CASE WHEN mau > 0 THEN dau / mau END AS sticky_30,
       day - 6 < lo AS partial_7, day - 29 < lo AS partial_30
FROM m
