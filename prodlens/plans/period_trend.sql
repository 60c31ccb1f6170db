-- Titles and sales per year per platform and overall, missing years as 0, with growth.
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
), b AS (
  SELECT platform, year_of_release AS y, total_sales FROM t WHERE year_of_release IS NOT NULL
  UNION ALL SELECT 'all', year_of_release, total_sales FROM t WHERE year_of_release IS NOT NULL
), a AS (SELECT platform, y, count(*) AS titles, sum(total_sales) AS sales FROM b GROUP BY ALL),
span AS (SELECT platform, min(y) AS lo, max(y) AS hi FROM a GROUP BY platform),
g AS (
  SELECT s.platform, CAST(r.y AS INTEGER) AS year, coalesce(a.titles, 0) AS titles, coalesce(a.sales, 0.0) AS sales
  FROM span s, range(s.lo, s.hi + 1) r(y) LEFT JOIN a ON a.platform = s.platform AND a.y = r.y
)
SELECT platform, year, titles, sales,
       CASE WHEN lag(sales) OVER (PARTITION BY platform ORDER BY year) <> 0
            THEN sales / lag(sales) OVER (PARTITION BY platform ORDER BY year) - 1 END AS growth
FROM g
