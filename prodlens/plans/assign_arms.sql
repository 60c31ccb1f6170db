-- Salted md5 split of every user into two arms.
SELECT user_id, CAST(('0x' || substr(md5(CAST(user_id AS VARCHAR) || ':exp1'), 1, 8))::UBIGINT AS BIGINT) AS h,
       CAST(('0x' || substr(md5(CAST(user_id AS VARCHAR) || ':exp1'), 1, 8))::UBIGINT % 2 AS INTEGER) AS arm
FROM (SELECT DISTINCT user_id FROM app_users)
