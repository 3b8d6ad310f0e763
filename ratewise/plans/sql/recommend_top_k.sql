WITH uf AS (SELECT CAST(user_index AS INTEGER) AS user_idx, CAST(features AS DOUBLE[]) AS f FROM user_factors),
itf AS (SELECT CAST(item_index AS INTEGER) AS item_idx, CAST(features AS DOUBLE[]) AS f FROM item_factors),
scored AS (
  SELECT uf.user_idx, itf.item_idx, list_dot_product(uf.f, itf.f) AS score FROM uf, itf
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_idx ORDER BY score DESC, item_idx) AS rank FROM scored
),
top3 AS (SELECT user_idx, item_idx, score, rank FROM ranked WHERE rank <= 3)
SELECT user_idx, list(struct_pack(item_idx := item_idx, rating := CAST(score AS FLOAT)) ORDER BY rank) AS recommendations
FROM top3 GROUP BY user_idx
