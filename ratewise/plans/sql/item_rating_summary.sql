WITH p AS (SELECT *, CASE WHEN regexp_full_match(rating, '[ \t\n\r\x0B\x0C]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\x0B\x0C]*') AND NOT isinf(TRY_CAST(trim(rating, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) THEN TRY_CAST(trim(rating, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END AS v FROM ratings_raw WHERE asin IS NOT NULL)
SELECT asin, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(*) FILTER (WHERE v BETWEEN 1 AND 5) AS n_valid,
       avg(v) FILTER (WHERE v BETWEEN 1 AND 5) AS avg_rating,
       min(v) FILTER (WHERE v BETWEEN 1 AND 5) AS min_rating,
       max(v) FILTER (WHERE v BETWEEN 1 AND 5) AS max_rating
FROM p GROUP BY asin
