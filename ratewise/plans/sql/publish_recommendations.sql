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
)
SELECT u.user_id, m.asin, c.product_name, s.score, s.rank
FROM unseen s JOIN user_index_map u ON u.user_index = s.user_idx AND u.user_id IS NOT NULL
LEFT JOIN asin_index_map m ON m.item_index = s.item_idx
LEFT JOIN product_catalog c ON c.asin = m.asin
