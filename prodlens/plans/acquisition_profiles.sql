-- One profile per store user: first visit (ties: channel, device), payer flag.
WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY session_start, channel, device, region NULLS FIRST) AS rn
  FROM app_sessions
)
SELECT user_id, session_start AS first_ts, CAST(session_start AS DATE) AS first_dt, channel, region, device,
       user_id IN (SELECT user_id FROM purchases) AS payer
FROM s WHERE rn = 1
