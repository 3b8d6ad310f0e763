WITH upd AS (SELECT DISTINCT ON (update_id) * FROM rating_updates ORDER BY update_id),
valid_upd AS (
  SELECT * FROM upd
  WHERE NOT (user_id IS NULL OR regexp_full_match(user_id, '[ \t\n\r\x0B\x0C]*')) AND NOT (asin IS NULL OR regexp_full_match(asin, '[ \t\n\r\x0B\x0C]*')) AND rating BETWEEN 1 AND 5 AND rated_at IS NOT NULL
),
known AS (
  SELECT date_trunc('month', v.received_at AT TIME ZONE 'UTC') AS month, v.rating - list_dot_product(CAST(uf.features AS DOUBLE[]), CAST(itf.features AS DOUBLE[])) AS miss
  FROM valid_upd v LEFT JOIN (user_index_map u JOIN user_factors uf ON uf.user_index = u.user_index) ON u.user_id = v.user_id
  LEFT JOIN (asin_index_map a JOIN item_factors itf ON itf.item_index = a.item_index) ON a.asin = v.asin
)
SELECT CAST(month AS DATE) AS month, count(*) AS n_updates, count(miss) AS n_scored, sqrt(avg(miss * miss)) AS rmse FROM known GROUP BY 1
