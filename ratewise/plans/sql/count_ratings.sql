SELECT count(*) AS n_ratings FROM ratings_raw
