WITH encoded AS (
  SELECT CAST(u.user_index AS INTEGER) AS user_idx, CAST(m.item_index AS INTEGER) AS item_idx,
         CASE WHEN regexp_full_match(r.rating, '[ \t\n\r\x0B\x0C]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\x0B\x0C]*') AND NOT isinf(TRY_CAST(trim(r.rating, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) THEN TRY_CAST(trim(r.rating, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END AS rating
  FROM ratings_raw r
  JOIN user_index_map u ON r.user_id = u.user_id
  JOIN asin_index_map m ON r.asin = m.asin
),
labelled AS (
  SELECT user_idx, item_idx, rating, CAST(('0x' || substr(md5(concat_ws(':', '42', user_idx, item_idx)), 1, 8)) AS BIGINT) % 100 AS bucket FROM encoded WHERE rating IS NOT NULL
),
test AS (SELECT user_idx, item_idx, rating FROM labelled WHERE bucket >= 80), uf AS (SELECT CAST(user_index AS INTEGER) AS user_idx, CAST(features AS DOUBLE[]) AS f FROM user_factors),
itf AS (SELECT CAST(item_index AS INTEGER) AS item_idx, CAST(features AS DOUBLE[]) AS f FROM item_factors)
SELECT t.user_idx, t.item_idx, t.rating AS actual, list_dot_product(uf.f, itf.f) AS predicted
FROM test t JOIN uf ON t.user_idx = uf.user_idx JOIN itf ON t.item_idx = itf.item_idx
