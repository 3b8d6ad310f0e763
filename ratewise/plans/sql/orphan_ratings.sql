SELECT asin, count(*) AS n_rows FROM ratings_raw r
WHERE asin IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_catalog c WHERE c.asin = r.asin)
GROUP BY asin
