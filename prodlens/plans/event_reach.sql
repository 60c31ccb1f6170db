-- Events, devices and device share per screen and font group, and for all groups.
WITH e AS (SELECT DISTINCT * FROM app_events WHERE ts >= TIMESTAMP '2026-03-01'),
g AS (SELECT exp_id, count(DISTINCT device_id) AS n FROM e GROUP BY exp_id),
t AS (SELECT count(DISTINCT device_id) AS n FROM e)
SELECT event_name, exp_id, count(*) AS events, count(DISTINCT device_id) AS devices,
       count(DISTINCT device_id) / any_value(g.n) AS share
FROM e JOIN g USING (exp_id) GROUP BY event_name, exp_id
UNION ALL
SELECT event_name, NULL, count(*), count(DISTINCT device_id), count(DISTINCT device_id) / any_value(t.n)
FROM e, t GROUP BY event_name
