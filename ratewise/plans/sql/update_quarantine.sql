WITH upd AS (SELECT DISTINCT ON (update_id) * FROM rating_updates ORDER BY update_id)
SELECT update_id, user_id, asin, rating, rated_at, received_at, reason FROM (
  SELECT *, CASE WHEN (user_id IS NULL OR regexp_full_match(user_id, '[ \t\n\r\x0B\x0C]*')) THEN 'missing_user'
                 WHEN (asin IS NULL OR regexp_full_match(asin, '[ \t\n\r\x0B\x0C]*')) THEN 'missing_asin'
                 WHEN rating IS NULL OR rating NOT BETWEEN 1 AND 5 THEN 'bad_rating'
                 WHEN rated_at IS NULL THEN 'missing_rated_at' END AS reason
  FROM upd
) WHERE reason IS NOT NULL
