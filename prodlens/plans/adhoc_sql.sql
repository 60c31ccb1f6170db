-- Default ad hoc question: daily feed activity per country with at least 10 views.
SELECT CAST(ts AS DATE) AS day, country, count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE lower(trim(action)) = 'view') AS views,
       count(*) FILTER (WHERE lower(trim(action)) = 'like') AS likes
FROM feed_actions WHERE ts >= TIMESTAMP '2026-02-01' AND ts < TIMESTAMP '2026-04-01'
GROUP BY 1, 2 HAVING count(*) FILTER (WHERE lower(trim(action)) = 'view') >= 10
