WITH users AS (
  SELECT user_id, CAST(row_number() OVER (ORDER BY user_id) - 1 AS INTEGER) AS user_idx
  FROM (SELECT DISTINCT user_id FROM ratings_raw WHERE user_id IS NOT NULL)
),
items AS (
  SELECT asin, CAST(row_number() OVER (ORDER BY asin) - 1 AS INTEGER) AS item_idx
  FROM (SELECT DISTINCT asin FROM ratings_raw WHERE asin IS NOT NULL)
)
SELECT u.user_idx, i.item_idx, CASE WHEN regexp_full_match(r.rating, '[ \t\n\r\x0B\x0C]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\x0B\x0C]*') AND NOT isinf(TRY_CAST(trim(r.rating, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) THEN TRY_CAST(trim(r.rating, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END AS rating
FROM ratings_raw r LEFT JOIN users u ON r.user_id = u.user_id LEFT JOIN items i ON r.asin = i.asin
