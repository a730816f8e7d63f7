-- Rows per state in every archived run against the run before.
WITH s AS (SELECT DISTINCT * FROM snapshots),
g AS (SELECT r.observed_at, f.source, f.source_ord FROM (SELECT DISTINCT observed_at FROM s) r, feed_sources f),
c AS (SELECT observed_at, regexp_replace(uf, '^\s+|\s+$', '', 'g') AS source, count(*) AS n FROM s WHERE uf IS NOT NULL GROUP BY 1, 2),
x AS (SELECT g.observed_at, g.source, coalesce(c.n, 0) AS row_count FROM g LEFT JOIN c USING (observed_at, source))
SELECT observed_at, source, row_count,
       lag(row_count) OVER (PARTITION BY source ORDER BY observed_at) AS prev_row_count,
       row_count = 0 AS missing
FROM x
