SELECT user_id, asin, rating, count(*) AS copies FROM ratings_raw
GROUP BY user_id, asin, rating HAVING count(*) >= 2
