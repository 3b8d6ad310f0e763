SELECT CAST(user_id AS INTEGER) AS user_id, CAST(product_id AS INTEGER) AS product_id, rating FROM star_ratings
