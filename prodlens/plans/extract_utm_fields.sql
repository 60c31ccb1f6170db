-- Path and utm tags of each landing URL, raw text, NULL when absent or empty.
WITH s AS (
  SELECT user_id, session_start, landing_url,
         CASE WHEN strpos(landing_url, '?') > 0 THEN substr(landing_url, strpos(landing_url, '?') + 1) END AS q
  FROM app_sessions
)
SELECT user_id, session_start, landing_url,
       CASE WHEN strpos(landing_url, '?') > 0 THEN substr(landing_url, 1, strpos(landing_url, '?') - 1) ELSE landing_url END AS path,
       nullif(regexp_extract(q, '(?:^|&)utm_source=([^&]*)', 1), '') AS utm_source,
       nullif(regexp_extract(q, '(?:^|&)utm_medium=([^&]*)', 1), '') AS utm_medium,
       nullif(regexp_extract(q, '(?:^|&)utm_campaign=([^&]*)', 1), '') AS utm_campaign
FROM s
