SELECT 'user' AS kind, user_id AS id, count(*) AS n_rows FROM ratings_raw r
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM user_index_map m WHERE m.user_id = r.user_id) GROUP BY user_id
UNION ALL
SELECT 'item', asin, count(*) FROM ratings_raw r
WHERE asin IS NOT NULL AND NOT EXISTS (SELECT 1 FROM asin_index_map m WHERE m.asin = r.asin) GROUP BY asin
