-- Daily feed users, views, likes, distinct posts and CTR per os and source.
WITH f AS (SELECT DISTINCT * FROM feed_actions)
SELECT CAST(ts AS DATE) AS day, coalesce(lower(trim(os)), 'unknown') AS os, source,
       count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE lower(trim(action)) = 'view') AS views,
       count(*) FILTER (WHERE lower(trim(action)) = 'like') AS likes,
       count(DISTINCT post_id) AS posts,
       CASE WHEN count(*) FILTER (WHERE lower(trim(action)) = 'view') > 0 THEN
         count(*) FILTER (WHERE lower(trim(action)) = 'like')
         / count(*) FILTER (WHERE lower(trim(action)) = 'view') END AS ctr
FROM f GROUP BY 1, 2, 3
