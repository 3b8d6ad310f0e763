SELECT user_id, product_id, rating FROM star_ratings WHERE rating BETWEEN 1 AND 5
