SELECT DISTINCT asin FROM ratings_raw WHERE asin IS NOT NULL
