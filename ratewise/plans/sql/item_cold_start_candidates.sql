WITH parsed AS (SELECT *, CASE WHEN regexp_full_match(rating, '[ \t\n\r\x0B\x0C]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\x0B\x0C]*') AND NOT isinf(TRY_CAST(trim(rating, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) THEN TRY_CAST(trim(rating, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END AS v FROM ratings_raw),
valid AS (SELECT * FROM parsed WHERE v BETWEEN 1 AND 5),
per_item AS (SELECT asin, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users FROM valid WHERE asin IS NOT NULL GROUP BY asin)
SELECT p.asin, CAST(m.item_index AS INTEGER) AS item_idx, p.n_ratings, p.n_users
FROM per_item p JOIN asin_index_map m ON m.asin = p.asin
WHERE NOT EXISTS (SELECT 1 FROM item_factors f WHERE f.item_index = m.item_index)
