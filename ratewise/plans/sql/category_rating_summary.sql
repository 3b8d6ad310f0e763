WITH parsed AS (SELECT *, CASE WHEN regexp_full_match(rating, '[ \t\n\r\x0B\x0C]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\x0B\x0C]*') AND NOT isinf(TRY_CAST(trim(rating, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) THEN TRY_CAST(trim(rating, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END AS v FROM ratings_raw),
valid AS (SELECT * FROM parsed WHERE v BETWEEN 1 AND 5)
SELECT c.category, count(*) AS n_ratings, count(DISTINCT v.asin) AS n_products, avg(v.v) AS avg_rating
FROM valid v JOIN product_catalog c ON v.asin = c.asin
GROUP BY c.category
