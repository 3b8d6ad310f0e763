WITH kept AS (SELECT asin, item_index FROM asin_index_map WHERE asin IS NOT NULL),
new_ids AS (
  SELECT DISTINCT asin FROM (SELECT asin FROM ratings_raw UNION ALL SELECT asin FROM rating_updates)
  WHERE asin IS NOT NULL AND asin NOT IN (SELECT asin FROM kept)
)
SELECT asin, item_index FROM kept
UNION ALL
SELECT asin, (SELECT max(item_index) FROM asin_index_map) + row_number() OVER (ORDER BY asin) AS item_index FROM new_ids
