-- The five cities with most latest listings per state.
WITH L AS (SELECT DISTINCT * FROM snapshots WHERE observed_at = (SELECT max(observed_at) FROM snapshots)), g AS (SELECT uf, cidade, count(*) AS listings FROM L
          WHERE uf IS NOT NULL AND cidade IS NOT NULL GROUP BY uf, cidade),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY uf ORDER BY listings DESC, cidade) AS INTEGER)
              AS position FROM g)
SELECT uf, cidade, listings, position FROM r WHERE position <= 5
