-- Devices passing main, catalog, cart and payment screens in order within a day, per group.
WITH e AS (SELECT device_id, exp_id, event_name, ts FROM app_events WHERE ts >= TIMESTAMP '2026-03-01'),
s1 AS (SELECT device_id, exp_id, min(ts) AS t1 FROM e WHERE event_name = 'main_screen' GROUP BY ALL),
s2 AS (SELECT s1.*, (SELECT min(ts) FROM e WHERE e.device_id = s1.device_id AND e.exp_id = s1.exp_id
         AND e.event_name = 'catalog_screen' AND e.ts > s1.t1 AND e.ts <= s1.t1 + INTERVAL 1 DAY) AS t2 FROM s1),
s3 AS (SELECT s2.*, (SELECT min(ts) FROM e WHERE e.device_id = s2.device_id AND e.exp_id = s2.exp_id
         AND e.event_name = 'cart_screen' AND e.ts > s2.t2 AND e.ts <= s2.t1 + INTERVAL 1 DAY) AS t3 FROM s2),
s4 AS (SELECT s3.*, (SELECT min(ts) FROM e WHERE e.device_id = s3.device_id AND e.exp_id = s3.exp_id
         AND e.event_name = 'payment_success' AND e.ts > s3.t3 AND e.ts <= s3.t1 + INTERVAL 1 DAY) AS t4 FROM s3),
c AS (SELECT exp_id, count(t1) AS c1, count(t2) AS c2, count(t3) AS c3, count(t4) AS c4 FROM s4 GROUP BY exp_id),
l AS (
  SELECT exp_id, 1 AS step_no, 'main_screen' AS step, c1 AS devices, c1 AS prev, c1 AS first FROM c
  UNION ALL SELECT exp_id, 2, 'catalog_screen', c2, c1, c1 FROM c
  UNION ALL SELECT exp_id, 3, 'cart_screen', c3, c2, c1 FROM c
  UNION ALL SELECT exp_id, 4, 'payment_success', c4, c3, c1 FROM c
)
SELECT exp_id, CAST(step_no AS INTEGER) AS step_no, step, devices,
       CASE WHEN step_no = 1 THEN 1.0 WHEN prev > 0 THEN devices / prev END AS conv_prev,
       CASE WHEN first > 0 THEN devices / first END AS conv_first
FROM l
