SELECT user_id, asin, rating FROM ratings_raw
ORDER BY user_id ASC NULLS FIRST, asin ASC NULLS FIRST, rating ASC NULLS FIRST LIMIT 1000
