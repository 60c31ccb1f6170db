WITH units AS (
  SELECT lower(trim(a.experiment)) AS experiment, user_id, min(exp_group) AS g, min(enrolled_at) AS e
  FROM exp_assignments a WHERE exp_group IN (0, 1) GROUP BY ALL HAVING min(exp_group) = max(exp_group) AND min(enrolled_at) IS NOT NULL
), likes AS (SELECT DISTINCT * FROM feed_actions WHERE lower(trim(action)) = 'like'),
y AS (
  SELECT u.experiment, u.user_id, u.g, (u.e + INTERVAL 7 DAY)::DATE AS joined, count(f.ts) AS y
  FROM units u LEFT JOIN likes f ON f.user_id = u.user_id AND f.ts >= u.e AND f.ts < u.e + INTERVAL 7 DAY GROUP BY ALL
), days AS (
  SELECT experiment, unnest(generate_series(min(joined)::TIMESTAMP, TIMESTAMP '2026-03-31', INTERVAL 1 DAY))::DATE AS day FROM y GROUP BY experiment
), seen AS (
  SELECT experiment, day, count(*) FILTER (g = 0) AS n0, count(*) FILTER (g = 1) AS n1,
         avg(y) FILTER (g = 1) - avg(y) FILTER (g = 0) AS diff,
         sqrt(var_samp(y) FILTER (g = 0) / n0 + var_samp(y) FILTER (g = 1) / n1) AS se
  FROM days JOIN y USING (experiment) WHERE joined <= day GROUP BY ALL
), rated AS (
  SELECT *, CASE WHEN se > 0 THEN sqrt(se ^ 2 / (se ^ 2 + 0.0025)) * exp(0.0025 * diff ^ 2 / (2 * se ^ 2 * (se ^ 2 + 0.0025))) END AS ratio
  FROM seen
)
SELECT experiment, day, n0, n1, diff, se,
       coalesce(least(1, 1 / max(ratio) OVER (PARTITION BY experiment ORDER BY day)), 1)::DOUBLE AS p
FROM rated
