WITH uf AS (SELECT CAST(user_index AS INTEGER) AS user_idx, CAST(features AS DOUBLE[]) AS f FROM user_factors),
itf AS (SELECT CAST(item_index AS INTEGER) AS item_idx, CAST(features AS DOUBLE[]) AS f FROM item_factors),
scored AS (
  SELECT uf.user_idx, itf.item_idx, list_dot_product(uf.f, itf.f) AS score FROM uf, itf
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_idx ORDER BY score DESC, item_idx) AS rank FROM scored
),
top3 AS (SELECT user_idx, item_idx, score FROM ranked WHERE rank <= 3), rated AS (
  SELECT DISTINCT CAST(u.user_index AS INTEGER) AS user_idx, CAST(m.item_index AS INTEGER) AS item_idx
  FROM ratings_raw r JOIN user_index_map u ON r.user_id = u.user_id JOIN asin_index_map m ON r.asin = m.asin
)
SELECT t.user_idx, t.item_idx, t.score FROM top3 t
WHERE NOT EXISTS (SELECT 1 FROM rated r WHERE r.user_idx = t.user_idx AND r.item_idx = t.item_idx)
