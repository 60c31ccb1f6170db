-- Users in both groups of an experiment, and users enrolled in more than one experiment.
WITH a AS (SELECT DISTINCT lower(trim(experiment)) AS experiment, user_id, exp_group FROM exp_assignments),
per AS (SELECT experiment, user_id, min(exp_group) AS g0, max(exp_group) AS g1 FROM a GROUP BY ALL)
SELECT experiment, user_id, 'both_groups' AS issue, NULL::VARCHAR AS other FROM per WHERE g0 <> g1
UNION ALL
SELECT p.experiment, p.user_id, 'overlap', q.experiment FROM per p JOIN per q ON p.user_id = q.user_id AND p.experiment <> q.experiment
