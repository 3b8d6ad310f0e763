WITH e AS (
  SELECT 'user' AS dictionary, user_id AS id, user_index AS idx FROM user_index_map
  UNION ALL SELECT 'item', asin, item_index FROM asin_index_map
),
problems AS (
  SELECT dictionary, id, idx, 'null_id' AS problem FROM e WHERE id IS NULL
  UNION ALL
  SELECT dictionary, id, idx, 'duplicate_id' FROM e WHERE id IS NOT NULL
    AND (SELECT count(*) FROM e e2 WHERE e2.dictionary = e.dictionary AND e2.id = e.id) > 1
  UNION ALL
  SELECT dictionary, id, idx, 'duplicate_index' FROM e
    WHERE (SELECT count(*) FROM e e2 WHERE e2.dictionary = e.dictionary AND e2.idx = e.idx) > 1
  UNION ALL
  SELECT dictionary, id, idx, 'index_out_of_range' FROM e WHERE idx < 0 OR idx > 2147483647
  UNION ALL
  SELECT dictionary, id, idx, 'untrimmed_id' FROM e WHERE regexp_matches(id, '^\s|\s$')
  UNION ALL
  SELECT dictionary, id, idx, 'case_variant' FROM e WHERE id IS NOT NULL
    AND EXISTS (SELECT 1 FROM e e2 WHERE e2.dictionary = e.dictionary AND lower(e2.id) = lower(e.id) AND e2.id <> e.id)
)
SELECT * FROM problems
