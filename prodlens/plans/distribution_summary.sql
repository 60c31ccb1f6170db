-- Box-plot numbers of total sales per platform.
WITH t0 AS (
  SELECT title_id, trim(name) AS name, lower(trim(name)) AS name_key, platform, year_of_release,
         lower(trim(genre)) AS genre, na_sales, eu_sales, jp_sales, other_sales,
         na_sales + eu_sales + jp_sales + other_sales AS total_sales, critic_score,
         CASE WHEN user_score IS NULL OR lower(trim(user_score)) = 'tbd' THEN NULL
              ELSE TRY_CAST(trim(user_score) AS DOUBLE) END AS user_score, rating
  FROM game_titles WHERE name IS NOT NULL
), t AS (
  SELECT * FROM t0
  QUALIFY row_number() OVER (PARTITION BY name_key, platform, year_of_release ORDER BY title_id) = 1
), q AS (
  SELECT platform, count(*) AS n, avg(total_sales) AS mean,
         CASE WHEN count(*) >= 2 THEN stddev_samp(total_sales) END AS sd,
         quantile_cont(total_sales, 0.25) AS q1, quantile_cont(total_sales, 0.5) AS median,
         quantile_cont(total_sales, 0.75) AS q3
  FROM t WHERE total_sales IS NOT NULL GROUP BY platform
)
SELECT q.platform, n, mean, sd, q1, median, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
       (SELECT count(*) FROM t WHERE t.platform = q.platform
          AND (t.total_sales < q1 - 1.5 * (q3 - q1) OR t.total_sales > q3 + 1.5 * (q3 - q1))) AS outliers
FROM q
