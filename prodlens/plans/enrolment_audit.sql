-- Per experiment and group: units, missing enrolment, outside all planned windows, inactive after enrolment, short follow-up.
WITH m AS (SELECT lower(trim(experiment)) AS experiment, exp_group, user_id, min(enrolled_at) AS enr FROM exp_assignments GROUP BY ALL),
p AS (SELECT lower(trim(experiment)) AS experiment, starts_at, ends_at FROM experiment_plans)
SELECT experiment, exp_group, count(*) AS units,
       count(*) FILTER (WHERE enr IS NULL) AS no_enrolment,
       CASE WHEN experiment IN (SELECT experiment FROM p) THEN count(*) FILTER (WHERE enr IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM p WHERE p.experiment = m.experiment AND m.enr >= p.starts_at AND m.enr < p.ends_at)) END AS outside,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM feed_actions f WHERE f.user_id = m.user_id AND f.ts >= m.enr)) AS inactive,
       count(*) FILTER (WHERE enr > TIMESTAMP '2026-04-01' - INTERVAL 7 DAY) AS short_followup
FROM m GROUP BY experiment, exp_group
