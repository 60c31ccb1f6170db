-- Top five platforms and genres per sales region with market share.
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
), l AS (
  SELECT 'platform' AS dimension, platform AS value, na_sales, eu_sales, jp_sales, other_sales FROM t
  UNION ALL SELECT 'genre', genre, na_sales, eu_sales, jp_sales, other_sales FROM t
), r AS (
  SELECT 'na' AS region, dimension, value, na_sales AS s FROM l
  UNION ALL SELECT 'eu', dimension, value, eu_sales FROM l
  UNION ALL SELECT 'jp', dimension, value, jp_sales FROM l
  UNION ALL SELECT 'other', dimension, value, other_sales FROM l
), a AS (SELECT region, dimension, value, sum(s) AS sales FROM r GROUP BY ALL),
k AS (
  SELECT *, sales / sum(sales) OVER (PARTITION BY region, dimension) AS share,
         row_number() OVER (PARTITION BY region, dimension ORDER BY sales DESC, value NULLS FIRST) AS rank
  FROM a
)
SELECT region, dimension, CAST(rank AS INTEGER) AS rank, value, sales, share FROM k WHERE rank <= 5
