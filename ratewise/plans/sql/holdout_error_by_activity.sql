WITH encoded AS (
  SELECT CAST(u.user_index AS INTEGER) AS user_idx, CAST(m.item_index AS INTEGER) AS item_idx,
         CASE WHEN regexp_full_match(r.rating, '[ \t\n\r\x0B\x0C]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\x0B\x0C]*') AND NOT isinf(TRY_CAST(trim(r.rating, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) THEN TRY_CAST(trim(r.rating, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END AS rating
  FROM ratings_raw r
  JOIN user_index_map u ON r.user_id = u.user_id
  JOIN asin_index_map m ON r.asin = m.asin
),
labelled AS (
  SELECT user_idx, item_idx, rating, CAST(('0x' || substr(md5(concat_ws(':', '42', user_idx, item_idx)), 1, 8)) AS BIGINT) % 100 AS bucket FROM encoded WHERE rating IS NOT NULL
), uf AS (SELECT CAST(user_index AS INTEGER) AS user_idx, CAST(features AS DOUBLE[]) AS f FROM user_factors),
itf AS (SELECT CAST(item_index AS INTEGER) AS item_idx, CAST(features AS DOUBLE[]) AS f FROM item_factors),
train_counts AS (SELECT user_idx, count(*) AS n_train FROM labelled WHERE bucket < 80 GROUP BY user_idx),
scored AS (
  SELECT l.user_idx, pow(l.rating - list_dot_product(uf.f, itf.f), 2) AS sq, coalesce(tc.n_train, 0) AS n
  FROM labelled l JOIN uf ON l.user_idx = uf.user_idx JOIN itf ON l.item_idx = itf.item_idx
  LEFT JOIN train_counts tc ON tc.user_idx = l.user_idx
  WHERE l.bucket >= 80
)
SELECT CASE WHEN n = 0 THEN '0' WHEN n = 1 THEN '1' WHEN n <= 4 THEN '2-4' WHEN n <= 19 THEN '5-19' ELSE '20+' END AS band,
       count(DISTINCT user_idx) AS n_users, count(*) AS n_scored, sqrt(avg(sq)) AS rmse
FROM scored GROUP BY 1
