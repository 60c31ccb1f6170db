-- Each user's current profile; registered_at is the earliest seen.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) AS rn,
         min(registered_at) OVER (PARTITION BY user_id) AS first_reg
  FROM app_users
)
SELECT user_id, first_reg AS registered_at, updated_at, lower(trim(source)) AS source, country, city,
       lower(trim(os)) AS os, CASE WHEN age BETWEEN 10 AND 100 THEN age END AS age, gender
FROM r WHERE rn = 1
