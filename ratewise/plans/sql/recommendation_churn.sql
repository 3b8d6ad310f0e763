WITH ua AS (SELECT CAST(user_index AS INTEGER) AS u, CAST(features AS DOUBLE[]) AS f FROM user_factors),
ia AS (SELECT CAST(item_index AS INTEGER) AS i, CAST(features AS DOUBLE[]) AS f FROM item_factors),
ub AS (SELECT CAST(user_index AS INTEGER) AS u, CAST(features AS DOUBLE[]) AS f FROM user_factors_next),
ib AS (SELECT CAST(item_index AS INTEGER) AS i, CAST(features AS DOUBLE[]) AS f FROM item_factors_next),
shared AS (SELECT ua.u FROM ua JOIN ub USING (u)),
old AS (
  SELECT u, i, row_number() OVER (PARTITION BY u ORDER BY list_dot_product(ua.f, ia.f) DESC, i) AS rank
  FROM ua JOIN shared USING (u), ia QUALIFY rank <= 3
),
new AS (
  SELECT u, i, row_number() OVER (PARTITION BY u ORDER BY list_dot_product(ub.f, ib.f) DESC, i) AS rank
  FROM ub JOIN shared USING (u), ib QUALIFY rank <= 3
),
changed AS (
  SELECT rank, count(*) AS n FROM old FULL JOIN new USING (u, rank) WHERE old.i IS DISTINCT FROM new.i GROUP BY rank
),
total AS (SELECT count(*) AS n FROM shared)
SELECT CAST(r.rank AS INTEGER) AS rank, total.n AS n_users, coalesce(changed.n, 0) AS n_changed,
       coalesce(changed.n, 0) / nullif(total.n, 0) AS share_changed
FROM total, range(1, 4) r(rank) LEFT JOIN changed ON changed.rank = r.rank
