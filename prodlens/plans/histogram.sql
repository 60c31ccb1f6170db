-- Critic scores per genre in 10 bins over [0, 100) with under- and overflow bins.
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
), s AS (
  SELECT genre, CASE WHEN critic_score < 0 THEN 0 WHEN critic_score >= 100 THEN 11
                     ELSE least(CAST(floor(critic_score / 10) AS INTEGER) + 1, 10) END AS bin
  FROM t WHERE critic_score IS NOT NULL
), tot AS (SELECT genre, count(*) AS n FROM s GROUP BY genre)
SELECT tot.genre, CAST(b.bin AS INTEGER) AS bin,
       (SELECT count(*) FROM s WHERE s.genre IS NOT DISTINCT FROM tot.genre AND s.bin = b.bin) AS count,
       (SELECT count(*) FROM s WHERE s.genre IS NOT DISTINCT FROM tot.genre AND s.bin = b.bin) / tot.n AS share
FROM tot, range(0, 12) b(bin)
