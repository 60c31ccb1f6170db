-- New feed users per start day and current source, with running totals.
WITH starts AS (SELECT user_id, CAST(min(ts) AS DATE) AS day FROM feed_actions GROUP BY user_id),
prof AS (SELECT user_id, lower(trim(arg_max_null(source, updated_at))) AS source FROM app_users GROUP BY user_id),
n AS (SELECT day, source, count(*) AS new_users FROM starts LEFT JOIN prof USING (user_id) GROUP BY ALL)
SELECT day, source, new_users,
       CAST(sum(new_users) OVER (PARTITION BY source ORDER BY day) AS BIGINT) AS cumulative_users
FROM n
