WITH encoded AS (
  SELECT CAST(u.user_index AS INTEGER) AS user_idx, CAST(m.item_index AS INTEGER) AS item_idx,
         CASE WHEN regexp_full_match(r.rating, '[ \t\n\r\x0B\x0C]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\x0B\x0C]*') AND NOT isinf(TRY_CAST(trim(r.rating, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) THEN TRY_CAST(trim(r.rating, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END AS rating
  FROM ratings_raw r
  JOIN user_index_map u ON r.user_id = u.user_id
  JOIN asin_index_map m ON r.asin = m.asin
) SELECT * FROM encoded
