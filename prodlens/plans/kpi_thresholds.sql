-- KPI cut-offs over operators with at least 10 calls.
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
), r AS (SELECT * FROM kp WHERE calls >= 10)
SELECT 'missed_share' AS kpi, 'high' AS direction, 0.75 AS percentile,
       quantile_cont(missed_share, 0.75) AS cutoff, count(missed_share) AS operators FROM r
UNION ALL SELECT 'avg_wait', 'high', 0.75, quantile_cont(avg_wait, 0.75), count(avg_wait) FROM r
UNION ALL SELECT 'outbound_per_day', 'low', 0.25, quantile_cont(outbound_per_day, 0.25), count(outbound_per_day) FROM r
