SELECT asin, CAST(row_number() OVER (ORDER BY asin) - 1 AS INTEGER) AS item_idx
FROM (SELECT DISTINCT asin FROM ratings_raw WHERE asin IS NOT NULL)
