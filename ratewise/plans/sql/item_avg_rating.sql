SELECT asin, avg(CASE WHEN regexp_full_match(rating, '[ \t\n\r\x0B\x0C]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\x0B\x0C]*') AND NOT isinf(TRY_CAST(trim(rating, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) THEN TRY_CAST(trim(rating, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END) AS avg_rating FROM ratings_raw GROUP BY asin
