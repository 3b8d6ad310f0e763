WITH upd AS (SELECT DISTINCT ON (update_id) * FROM rating_updates ORDER BY update_id),
d AS (SELECT source, (epoch_us(received_at) - epoch_us(rated_at)) / 1e6 AS delay FROM upd WHERE rated_at IS NOT NULL)
SELECT source, count(*) AS n_updates, count(*) FILTER (WHERE delay > 86400) AS n_late,
       count(*) FILTER (WHERE delay < 0) AS n_early, CAST(floor(max(delay)) AS BIGINT) AS max_delay_s
FROM d GROUP BY source
