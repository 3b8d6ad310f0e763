SELECT user_id, CAST(row_number() OVER (ORDER BY user_id) - 1 AS INTEGER) AS user_idx
FROM (SELECT DISTINCT user_id FROM ratings_raw WHERE user_id IS NOT NULL)
