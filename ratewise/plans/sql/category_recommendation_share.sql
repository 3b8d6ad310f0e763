WITH uf AS (SELECT CAST(user_index AS INTEGER) AS user_idx, CAST(features AS DOUBLE[]) AS f FROM user_factors),
itf AS (SELECT CAST(item_index AS INTEGER) AS item_idx, CAST(features AS DOUBLE[]) AS f FROM item_factors),
scored AS (
  SELECT uf.user_idx, itf.item_idx, list_dot_product(uf.f, itf.f) AS score FROM uf, itf
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_idx ORDER BY score DESC, item_idx) AS rank FROM scored
),
top3 AS (SELECT user_idx, item_idx, score FROM ranked WHERE rank <= 3),
pos AS (
  SELECT t.user_idx, c.category FROM top3 t
  LEFT JOIN asin_index_map m ON m.item_index = t.item_idx
  LEFT JOIN product_catalog c ON c.asin = m.asin
  WHERE t.score > 0
)
SELECT category, count(*) AS n_recommendations, count(DISTINCT user_idx) AS n_users,
       count(*) / sum(count(*)) OVER () AS share
FROM pos GROUP BY category
