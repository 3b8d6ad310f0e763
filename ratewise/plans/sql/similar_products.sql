WITH v AS (SELECT CAST(item_index AS INTEGER) AS i, CAST(features AS DOUBLE[]) AS f FROM item_factors),
measured AS (SELECT i, f, sqrt(list_dot_product(f, f)) AS l FROM v WHERE list_dot_product(f, f) > 0),
near AS (
  SELECT a.i AS item_idx, b.i AS similar_item_idx, list_dot_product(a.f, b.f) / (a.l * b.l) AS similarity,
         row_number() OVER (PARTITION BY a.i ORDER BY round(list_dot_product(a.f, b.f) / (a.l * b.l), 13) DESC, b.i) AS rank
  FROM measured a JOIN measured b ON a.i <> b.i QUALIFY rank <= 3
),
names AS (SELECT asin, arg_min(coalesce(product_name, chr(1)), product_id) AS product_name FROM product_catalog WHERE asin IS NOT NULL GROUP BY asin)
SELECT near.item_idx, a.asin, near.similar_item_idx, b.asin AS similar_asin, nullif(n.product_name, chr(1)) AS similar_name,
       near.similarity, CAST(near.rank AS INTEGER) AS rank
FROM near LEFT JOIN asin_index_map a ON a.item_index = near.item_idx
LEFT JOIN asin_index_map b ON b.item_index = near.similar_item_idx LEFT JOIN names n ON n.asin = b.asin
