WITH new AS (
  SELECT user_id, min(registered_at) AS r FROM app_users GROUP BY user_id
  HAVING min(registered_at) BETWEEN TIMESTAMP '2026-02-01' AND TIMESTAMP '2026-03-04'
), actions AS (
  SELECT user_id, ts, lower(trim(action)) AS action, post_id, NULL AS receiver_id FROM (SELECT DISTINCT * FROM feed_actions)
  UNION ALL SELECT user_id, ts, 'message', NULL, receiver_id FROM (SELECT DISTINCT * FROM chat_messages)
), counted AS (
  SELECT new.user_id, count(*) FILTER (ts >= r + INTERVAL 14 DAY AND ts < r + INTERVAL 28 DAY) > 0 AS stayed,
         count(*) FILTER (early AND action = 'view') AS views, count(*) FILTER (early AND action = 'like') AS likes,
         count(DISTINCT post_id) FILTER (early) AS posts, count(receiver_id) FILTER (early) AS messages,
         count(DISTINCT receiver_id) FILTER (early) AS receivers, count(DISTINCT ts::DATE) FILTER (early) AS active_days
  FROM new LEFT JOIN (SELECT a.*, ts >= n.r AND ts < n.r + INTERVAL 7 DAY AS early FROM actions a JOIN new n USING (user_id)) a USING (user_id)
  GROUP BY new.user_id
), long AS (UNPIVOT counted ON views, likes, posts, messages, receivers, active_days INTO NAME behaviour VALUE amount),
thresholds AS (SELECT DISTINCT behaviour, amount AS threshold FROM long WHERE amount > 0)
SELECT behaviour, threshold, count(*) AS users, count(*) FILTER (amount >= threshold) AS reached,
       avg(stayed::INT) FILTER (amount >= threshold) AS stayed_reached, avg(stayed::INT) FILTER (amount < threshold) AS stayed_other,
       CASE WHEN var_pop((amount >= threshold)::INT) > 0 AND var_pop(stayed::INT) > 0
            THEN corr((amount >= threshold)::INT, stayed::INT) END AS phi
FROM thresholds JOIN long USING (behaviour) GROUP BY ALL
