WITH parsed AS (SELECT *, CASE WHEN regexp_full_match(rating, '[ \t\n\r\x0B\x0C]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\x0B\x0C]*') AND NOT isinf(TRY_CAST(trim(rating, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) THEN TRY_CAST(trim(rating, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END AS v FROM ratings_raw),
valid AS (SELECT * FROM parsed WHERE v BETWEEN 1 AND 5)
SELECT user_id, asin, count(*) AS n_rows, count(DISTINCT v) AS n_values, min(v) AS min_rating, max(v) AS max_rating
FROM valid WHERE user_id IS NOT NULL AND asin IS NOT NULL
GROUP BY user_id, asin HAVING count(DISTINCT v) >= 2
