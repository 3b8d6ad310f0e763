WITH uf AS (SELECT CAST(user_index AS INTEGER) AS user_idx, CAST(features AS DOUBLE[]) AS f FROM user_factors),
itf AS (SELECT CAST(item_index AS INTEGER) AS item_idx, CAST(features AS DOUBLE[]) AS f FROM item_factors),
pairs AS (
  SELECT DISTINCT CAST(u.user_index AS INTEGER) AS user_idx, CAST(m.item_index AS INTEGER) AS item_idx
  FROM rating_updates r JOIN user_index_map u ON r.user_id = u.user_id JOIN asin_index_map m ON r.asin = m.asin
)
SELECT p.user_idx, p.item_idx, list_dot_product(uf.f, itf.f) AS prediction
FROM pairs p JOIN uf ON p.user_idx = uf.user_idx JOIN itf ON p.item_idx = itf.item_idx
