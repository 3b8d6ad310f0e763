WITH upd AS (SELECT DISTINCT ON (update_id) * FROM rating_updates ORDER BY update_id),
valid_upd AS (
  SELECT * FROM upd
  WHERE NOT (user_id IS NULL OR regexp_full_match(user_id, '[ \t\n\r\x0B\x0C]*')) AND NOT (asin IS NULL OR regexp_full_match(asin, '[ \t\n\r\x0B\x0C]*')) AND rating BETWEEN 1 AND 5 AND rated_at IS NOT NULL
)
SELECT CAST(timezone('UTC', rated_at) AS DATE) AS day, source, count(*) AS n_updates, avg(rating) AS avg_rating
FROM valid_upd GROUP BY 1, 2
