-- Detectable effect of each coming experiment per sample size, from the variance of an equally long past period.
WITH p AS (SELECT plan_id, lower(trim(experiment)) AS experiment, lower(trim(metric)) AS metric, treatment_share AS s, target_effect AS t,
                  TIMESTAMP '2026-04-01' - (ends_at - starts_at) AS since FROM experiment_plans WHERE starts_at >= TIMESTAMP '2026-04-01'),
q AS (SELECT * FROM p WHERE metric IN ('views', 'likes', 'messages')), d AS (SELECT DISTINCT since FROM q),
f AS (SELECT since, user_id, count(*) FILTER (WHERE lower(trim(action)) = 'view') AS views, count(*) FILTER (WHERE lower(trim(action)) = 'like') AS likes
      FROM (SELECT DISTINCT * FROM feed_actions) JOIN d ON ts >= since AND ts < TIMESTAMP '2026-04-01' GROUP BY ALL),
c AS (SELECT since, user_id, count(*) AS messages FROM (SELECT DISTINCT * FROM chat_messages) JOIN d ON ts >= since AND ts < TIMESTAMP '2026-04-01' GROUP BY ALL),
u AS (SELECT since, views, likes, coalesce(messages, 0) AS messages FROM f LEFT JOIN c USING (since, user_id)),
o AS (SELECT since, metric, count(*) AS audience, avg(v) AS mean, stddev_samp(v) AS sd FROM (UNPIVOT u ON views, likes, messages INTO NAME metric VALUE v) GROUP BY ALL),
n AS (SELECT unnest([1000, 2000, 5000, 10000, 20000, 50000, 100000, 200000, 500000, 1000000])::BIGINT AS n),
r AS (SELECT *, CASE WHEN s > 0 AND s < 1 THEN 2.801585 * sd * sqrt(1 / (n * s) + 1 / (n * (1 - s))) END AS mde FROM q LEFT JOIN o USING (since, metric), n)
SELECT plan_id, experiment, metric, n, coalesce(audience, 0) AS audience, mean, sd, mde, mde / nullif(mean, 0) AS relative_mde,
       CASE WHEN s > 0 AND s < 1 THEN pow(2.801585 * sd / nullif(mean * t, 0), 2) * (1 / s + 1 / (1 - s)) END AS users_needed FROM r
