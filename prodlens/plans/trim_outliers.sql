-- Store-experiment users above the pooled 99th percentile of orders or revenue.
WITH a AS (SELECT DISTINCT * FROM exp_assignments),
a2 AS (SELECT lower(trim(experiment)) AS experiment, user_id, exp_group, enrolled_at FROM a),
units AS (
  SELECT experiment, user_id, min(exp_group) AS exp_group, min(enrolled_at) AS enrolled_at FROM a2
  GROUP BY experiment, user_id HAVING min(exp_group) = max(exp_group) AND min(enrolled_at) IS NOT NULL
), o AS (SELECT order_id, any_value(user_id) AS user_id, any_value(ts) AS ts, coalesce(max(revenue), 0) AS revenue FROM purchases GROUP BY order_id),
su AS (SELECT * FROM units WHERE experiment = 'store_checkout'),
co AS (SELECT o.*, su.exp_group FROM o JOIN su USING (user_id) WHERE o.ts >= su.enrolled_at),
pu AS (
  SELECT su.user_id, su.exp_group, CAST(count(co.order_id) AS BIGINT) AS orders, coalesce(sum(co.revenue), 0.0) AS revenue
  FROM su LEFT JOIN co USING (user_id) GROUP BY ALL
), cut AS (SELECT quantile_cont(orders, 0.99) AS co, quantile_cont(revenue, 0.99) AS cr FROM pu)
SELECT user_id, exp_group, orders, revenue,
       CASE WHEN orders > co AND revenue > cr THEN 'both' WHEN orders > co THEN 'orders' ELSE 'revenue' END AS reason
FROM pu, cut WHERE orders > co OR revenue > cr
