WITH kept AS (SELECT user_id, user_index FROM user_index_map WHERE user_id IS NOT NULL),
new_ids AS (
  SELECT DISTINCT user_id FROM (SELECT user_id FROM ratings_raw UNION ALL SELECT user_id FROM rating_updates)
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM kept)
)
SELECT user_id, user_index FROM kept
UNION ALL
SELECT user_id, (SELECT max(user_index) FROM user_index_map) + row_number() OVER (ORDER BY user_id) AS user_index FROM new_ids
