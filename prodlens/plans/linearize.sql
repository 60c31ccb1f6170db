-- Linearized CTR of feed-ranking users: l = likes - K views, K = control CTR.
WITH a AS (SELECT DISTINCT * FROM exp_assignments),
a2 AS (SELECT lower(trim(experiment)) AS experiment, user_id, exp_group, enrolled_at FROM a),
units AS (
  SELECT experiment, user_id, min(exp_group) AS exp_group, min(enrolled_at) AS enrolled_at FROM a2
  GROUP BY experiment, user_id HAVING min(exp_group) = max(exp_group) AND min(enrolled_at) IS NOT NULL
), f AS (SELECT DISTINCT * FROM feed_actions),
pu AS (
  SELECT u.user_id, u.exp_group,
    (SELECT count(*) FROM f WHERE f.user_id = u.user_id AND f.ts >= u.enrolled_at AND lower(trim(f.action)) = 'like') AS likes,
    (SELECT count(*) FROM f WHERE f.user_id = u.user_id AND f.ts >= u.enrolled_at AND lower(trim(f.action)) = 'view') AS views
  FROM units u WHERE experiment = 'ab_feed_ctr'
), k AS (SELECT sum(likes) / sum(views) AS k FROM pu WHERE exp_group = 0)
SELECT user_id, exp_group, likes, views, k, likes - k * views AS l FROM pu, k
