WITH upd AS (SELECT DISTINCT ON (update_id) * FROM rating_updates ORDER BY update_id),
valid_upd AS (
  SELECT * FROM upd
  WHERE NOT (user_id IS NULL OR regexp_full_match(user_id, '[ \t\n\r\x0B\x0C]*')) AND NOT (asin IS NULL OR regexp_full_match(asin, '[ \t\n\r\x0B\x0C]*')) AND rating BETWEEN 1 AND 5 AND rated_at IS NOT NULL
),
period AS (SELECT epoch_us(max(rated_at)) - epoch_us(min(rated_at)) + 86400000000 AS length FROM valid_upd),
marked AS (
  SELECT asin, rated_at, rating, count(*) OVER (PARTITION BY asin) AS of_product,
         coalesce(epoch_us(rated_at) - epoch_us(lag(rated_at) OVER (PARTITION BY asin ORDER BY rated_at)) > 86400000000, true) AS opens
  FROM valid_upd
),
placed AS (SELECT *, count_if(opens) OVER (PARTITION BY asin ORDER BY rated_at) AS spell FROM marked)
SELECT asin, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS n_updates, avg(rating) AS avg_rating,
       (count(*) / (epoch_us(max(rated_at)) - epoch_us(min(rated_at)) + 86400000000)) / (any_value(of_product) / any_value(length)) AS times_usual
FROM placed, period GROUP BY asin, spell HAVING count(*) >= 3 AND times_usual >= 5
