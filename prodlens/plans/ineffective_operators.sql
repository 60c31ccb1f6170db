-- Rated operators with strict KPI breaches; ineffective at two or more.
WITH c AS (SELECT DISTINCT * FROM phone_calls WHERE operator_id IS NOT NULL),
k AS (
  SELECT operator_id, min(centre_id) AS centre_id, sum(calls_count) AS calls,
         sum(calls_count) FILTER (WHERE direction = 'in') AS inbound,
         sum(calls_count) FILTER (WHERE direction = 'in' AND is_missed_call) AS missed,
         sum(total_call_duration - call_duration) FILTER (WHERE direction = 'in' AND NOT is_missed_call) AS wait_sum,
         sum(calls_count) FILTER (WHERE direction = 'in' AND NOT is_missed_call) AS answered,
         coalesce(sum(calls_count) FILTER (WHERE direction = 'out'), 0) AS outbound,
         count(DISTINCT call_date) AS active_days
  FROM c GROUP BY operator_id
), kp AS (
  SELECT operator_id, centre_id, calls, coalesce(inbound, 0) AS inbound,
         CASE WHEN inbound > 0 THEN coalesce(missed, 0) / inbound END AS missed_share,
         CASE WHEN answered > 0 THEN wait_sum / answered END AS avg_wait,
         CASE WHEN active_days > 0 THEN outbound / active_days END AS outbound_per_day, active_days
  FROM k
), r AS (SELECT * FROM kp WHERE calls >= 10),
cut AS (
  SELECT quantile_cont(missed_share, 0.75) AS cm, quantile_cont(avg_wait, 0.75) AS cw,
         quantile_cont(outbound_per_day, 0.25) AS co FROM r
), b AS (
  SELECT r.*, CAST(coalesce(CAST(missed_share > cm AS INTEGER), 0) + coalesce(CAST(avg_wait > cw AS INTEGER), 0)
                   + coalesce(CAST(outbound_per_day < co AS INTEGER), 0) AS INTEGER) AS breaches
  FROM r, cut
)
SELECT operator_id, CAST(calls AS BIGINT) AS calls, missed_share, avg_wait, outbound_per_day, breaches,
       breaches >= 2 AS ineffective FROM b
