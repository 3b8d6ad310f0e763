WITH uf AS (SELECT CAST(user_index AS INTEGER) AS user_idx, CAST(features AS DOUBLE[]) AS f FROM user_factors),
itf AS (SELECT CAST(item_index AS INTEGER) AS item_idx, CAST(features AS DOUBLE[]) AS f FROM item_factors), rated AS (
  SELECT DISTINCT CAST(u.user_index AS INTEGER) AS user_idx, CAST(m.item_index AS INTEGER) AS item_idx
  FROM ratings_raw r JOIN user_index_map u ON r.user_id = u.user_id JOIN asin_index_map m ON r.asin = m.asin
),
cand AS (
  SELECT uf.user_idx, itf.item_idx, list_dot_product(uf.f, itf.f) AS score FROM uf, itf
  WHERE NOT EXISTS (SELECT 1 FROM rated r WHERE r.user_idx = uf.user_idx AND r.item_idx = itf.item_idx)
),
unseen AS (
  SELECT user_idx, item_idx, score, CAST(rank AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY user_idx ORDER BY score DESC, item_idx) AS rank FROM cand
  ) WHERE rank <= 3
),
liked AS (
  SELECT DISTINCT CAST(u.user_index AS INTEGER) AS user_idx, CAST(m.item_index AS INTEGER) AS item_idx
  FROM ratings_raw r JOIN user_index_map u ON r.user_id = u.user_id JOIN asin_index_map m ON r.asin = m.asin
  WHERE CASE WHEN regexp_full_match(r.rating, '[ \t\n\r\x0B\x0C]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\x0B\x0C]*') AND NOT isinf(TRY_CAST(trim(r.rating, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) THEN TRY_CAST(trim(r.rating, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END BETWEEN 4 AND 5
),
measured AS (SELECT item_idx, f, sqrt(list_dot_product(f, f)) AS l FROM itf WHERE list_dot_product(f, f) > 0),
reasons AS (
  SELECT s.user_idx, s.item_idx, b.item_idx AS reason_item_idx, list_dot_product(a.f, b.f) / (a.l * b.l) AS similarity
  FROM unseen s JOIN measured a ON a.item_idx = s.item_idx JOIN liked k ON k.user_idx = s.user_idx JOIN measured b ON b.item_idx = k.item_idx
  QUALIFY row_number() OVER (PARTITION BY s.user_idx, s.item_idx ORDER BY round(similarity, 13) DESC, b.item_idx) = 1
),
names AS (SELECT asin, arg_min(coalesce(product_name, chr(1)), product_id) AS product_name FROM product_catalog WHERE asin IS NOT NULL GROUP BY asin)
SELECT s.user_idx, s.item_idx, s.rank, r.reason_item_idx, nullif(n.product_name, chr(1)) AS reason_name, r.similarity
FROM unseen s LEFT JOIN reasons r ON r.user_idx = s.user_idx AND r.item_idx = s.item_idx
LEFT JOIN asin_index_map a ON a.item_index = r.reason_item_idx LEFT JOIN names n ON n.asin = a.asin
