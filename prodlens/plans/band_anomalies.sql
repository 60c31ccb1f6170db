-- Hourly feed rows against mean +- 3 sd of the 24 preceding hours.
WITH f AS (SELECT DISTINCT * FROM feed_actions WHERE ts >= TIMESTAMP '2026-02-01' AND ts < TIMESTAMP '2026-04-01'),
cal AS (SELECT b AS bucket FROM generate_series(TIMESTAMP '2026-02-01', TIMESTAMP '2026-03-31 23:00:00', INTERVAL 1 HOUR) g(b)),
h AS (SELECT date_trunc('hour', ts) AS bucket, count(*) AS n FROM f GROUP BY 1),
s AS (SELECT cal.bucket, CAST(coalesce(n, 0) AS DOUBLE) AS value FROM cal LEFT JOIN h USING (bucket)),
b AS (
  SELECT bucket, value, row_number() OVER (ORDER BY bucket) AS i,
         avg(value) OVER w AS m, stddev_samp(value) OVER w AS sd
  FROM s WINDOW w AS (ORDER BY bucket ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
SELECT bucket, value, CASE WHEN i > 24 THEN m - 3 * sd END AS lower, CASE WHEN i > 24 THEN m + 3 * sd END AS upper,
       coalesce(i > 24 AND (value < m - 3 * sd OR value > m + 3 * sd), false) AS anomaly
FROM b
