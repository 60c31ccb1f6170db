-- Cleaned game catalogue without re-listed titles (smallest title_id kept).
WITH t AS (
  SELECT title_id, trim(name) AS name, lower(trim(name)) AS name_key, platform, year_of_release,
         lower(trim(genre)) AS genre, na_sales, eu_sales, jp_sales, other_sales,
         na_sales + eu_sales + jp_sales + other_sales AS total_sales, critic_score,
         CASE WHEN user_score IS NULL OR lower(trim(user_score)) = 'tbd' THEN NULL
              ELSE TRY_CAST(trim(user_score) AS DOUBLE) END AS user_score, rating
  FROM game_titles WHERE name IS NOT NULL
)
SELECT * FROM t
QUALIFY row_number() OVER (PARTITION BY name_key, platform, year_of_release ORDER BY title_id) = 1
