-- Daily messages, senders, receivers and messages per sender per sender os.
WITH c AS (SELECT DISTINCT * FROM chat_messages)
SELECT CAST(ts AS DATE) AS day, coalesce(lower(trim(os)), 'unknown') AS os,
       count(*) AS messages, count(DISTINCT user_id) AS senders,
       count(DISTINCT receiver_id) AS receivers,
       count(*) / count(DISTINCT user_id) AS per_sender
FROM c GROUP BY 1, 2
