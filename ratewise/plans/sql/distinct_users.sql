SELECT DISTINCT user_id FROM ratings_raw WHERE user_id IS NOT NULL
