-- Daily CAC per channel: spend over users whose first visit was that day and channel.
WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY session_start, channel, device) AS rn FROM app_sessions
), n AS (
  SELECT CAST(session_start AS DATE) AS dt, channel, count(*) AS new_users FROM s WHERE rn = 1 GROUP BY ALL
), c AS (SELECT dt, channel, max(costs) AS spend FROM ad_costs GROUP BY ALL)
SELECT coalesce(n.dt, c.dt) AS dt, coalesce(n.channel, c.channel) AS channel,
       coalesce(n.new_users, 0) AS new_users, c.spend,
       CASE WHEN n.new_users > 0 THEN c.spend / n.new_users END AS cac
FROM n FULL OUTER JOIN c ON n.dt = c.dt AND n.channel = c.channel
