-- Daily cumulative store results per checkout group.
WITH a AS (SELECT DISTINCT * FROM exp_assignments),
a2 AS (SELECT lower(trim(experiment)) AS experiment, user_id, exp_group, enrolled_at FROM a),
units AS (
  SELECT experiment, user_id, min(exp_group) AS exp_group, min(enrolled_at) AS enrolled_at FROM a2
  GROUP BY experiment, user_id HAVING min(exp_group) = max(exp_group) AND min(enrolled_at) IS NOT NULL
), o AS (SELECT order_id, any_value(user_id) AS user_id, any_value(ts) AS ts, coalesce(max(revenue), 0) AS revenue FROM purchases GROUP BY order_id),
su AS (SELECT * FROM units WHERE experiment = 'store_checkout'),
co AS (SELECT o.*, su.exp_group FROM o JOIN su USING (user_id) WHERE o.ts >= su.enrolled_at),
b AS (SELECT min(CAST(enrolled_at AS DATE)) AS lo, (SELECT max(CAST(ts AS DATE)) FROM co) AS hi FROM su),
cal AS (SELECT CAST(d AS DATE) AS day, g.exp_group FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) s(d),
        (SELECT DISTINCT exp_group FROM su) g),
m AS (
  SELECT cal.day, cal.exp_group,
    (SELECT count(*) FROM su WHERE su.exp_group = cal.exp_group AND CAST(su.enrolled_at AS DATE) <= cal.day) AS users,
    (SELECT count(DISTINCT user_id) FROM co WHERE co.exp_group = cal.exp_group AND CAST(co.ts AS DATE) <= cal.day) AS buyers,
    (SELECT count(*) FROM co WHERE co.exp_group = cal.exp_group AND CAST(co.ts AS DATE) <= cal.day) AS orders,
    coalesce((SELECT sum(revenue) FROM co WHERE co.exp_group = cal.exp_group AND CAST(co.ts AS DATE) <= cal.day), 0.0) AS revenue
  FROM cal
), r AS (
  SELECT *, CASE WHEN users > 0 THEN buyers / users END AS conversion,
            CASE WHEN orders > 0 THEN revenue / orders END AS order_value FROM m
)
SELECT r.day, r.exp_group, r.users, r.buyers, r.orders, r.revenue, r.conversion, r.order_value,
       CASE WHEN r.exp_group = 1 AND c.order_value <> 0 THEN r.order_value / c.order_value - 1 END AS rel_order_value
FROM r LEFT JOIN r c ON c.day = r.day AND c.exp_group = 0
