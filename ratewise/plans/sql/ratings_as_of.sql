WITH upd AS (SELECT DISTINCT ON (update_id) * FROM rating_updates ORDER BY update_id),
valid_upd AS (
  SELECT * FROM upd
  WHERE NOT (user_id IS NULL OR regexp_full_match(user_id, '[ \t\n\r\x0B\x0C]*')) AND NOT (asin IS NULL OR regexp_full_match(asin, '[ \t\n\r\x0B\x0C]*')) AND rating BETWEEN 1 AND 5 AND rated_at IS NOT NULL
),
base AS (
  SELECT user_id, asin, max(v) AS rating FROM (SELECT *, CASE WHEN regexp_full_match(rating, '[ \t\n\r\x0B\x0C]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\x0B\x0C]*') AND NOT isinf(TRY_CAST(trim(rating, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) THEN TRY_CAST(trim(rating, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END AS v FROM ratings_raw)
  WHERE NOT (user_id IS NULL OR regexp_full_match(user_id, '[ \t\n\r\x0B\x0C]*')) AND NOT (asin IS NULL OR regexp_full_match(asin, '[ \t\n\r\x0B\x0C]*')) AND v BETWEEN 1 AND 5
  GROUP BY user_id, asin
),
win AS (
  SELECT user_id, asin, CAST(rating AS DOUBLE) AS rating, rated_at, update_id FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, asin ORDER BY rated_at DESC, received_at DESC, update_id DESC) AS rn
    FROM valid_upd WHERE received_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
  ) WHERE rn = 1
)
SELECT coalesce(w.user_id, b.user_id) AS user_id, coalesce(w.asin, b.asin) AS asin,
       coalesce(w.rating, b.rating) AS rating, w.rated_at, w.update_id
FROM base b FULL OUTER JOIN win w ON b.user_id = w.user_id AND b.asin = w.asin
