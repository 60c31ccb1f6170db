-- Campaign-window (2026-03-01 to 2026-03-08) users against the rest per source.
WITH ud AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS day FROM feed_actions),
st AS (SELECT user_id, min(day) AS sd FROM ud GROUP BY user_id),
lastd AS (SELECT max(day) AS ld FROM ud),
prof AS (SELECT user_id, lower(trim(arg_max_null(source, updated_at))) AS source FROM app_users GROUP BY user_id),
acts AS (SELECT user_id, count(*) AS n FROM (SELECT DISTINCT * FROM feed_actions) GROUP BY user_id),
u AS (
  SELECT st.user_id, p.source, st.sd,
         CASE WHEN st.sd >= DATE '2026-03-01' AND st.sd < DATE '2026-03-08' THEN 'campaign' ELSE 'rest' END AS grp,
         EXISTS (SELECT 1 FROM ud WHERE ud.user_id = st.user_id AND ud.day = st.sd + 1) AS r1,
         EXISTS (SELECT 1 FROM ud WHERE ud.user_id = st.user_id AND ud.day = st.sd + 7) AS r7,
         EXISTS (SELECT 1 FROM ud WHERE ud.user_id = st.user_id AND ud.day = st.sd + 14) AS r14,
         coalesce(a.n, 0) AS n
  FROM st LEFT JOIN prof p USING (user_id) LEFT JOIN acts a USING (user_id)
)
SELECT source, grp, count(*) AS users,
       avg(CASE WHEN r1 THEN 1.0 ELSE 0.0 END) FILTER (WHERE sd + 1 <= ld) AS retention_1,
       avg(CASE WHEN r7 THEN 1.0 ELSE 0.0 END) FILTER (WHERE sd + 7 <= ld) AS retention_7,
       avg(CASE WHEN r14 THEN 1.0 ELSE 0.0 END) FILTER (WHERE sd + 14 <= ld) AS retention_14,
       sum(n) / count(*) AS actions_per_user
FROM u, lastd GROUP BY source, grp
