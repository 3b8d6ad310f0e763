SELECT CAST(user_id AS INTEGER) AS user_idx, CAST(product_id AS INTEGER) AS item_idx,
       CAST(max(rating) AS DOUBLE) AS rating FROM star_ratings WHERE rating IS NOT NULL GROUP BY 1, 2
