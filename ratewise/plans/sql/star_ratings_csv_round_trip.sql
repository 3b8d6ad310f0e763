SELECT user_id, product_id, rating FROM star_ratings
