-- First, peak and last year and lifespan per platform.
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
), y AS (
  SELECT platform, year_of_release AS y, sum(total_sales) AS s FROM t WHERE year_of_release IS NOT NULL GROUP BY ALL
)
SELECT platform, CAST(min(y) AS INTEGER) AS first_year, CAST(arg_max(y, [s, -y]) AS INTEGER) AS peak_year,
       CAST(max(y) AS INTEGER) AS last_year, CAST(max(y) - min(y) + 1 AS INTEGER) AS lifespan,
       max(s) AS peak_sales
FROM y GROUP BY platform
