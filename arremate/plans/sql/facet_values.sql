-- Distinct states and stages of the latest snapshot, ranked by code point.
WITH L AS (SELECT DISTINCT * FROM snapshots WHERE observed_at = (SELECT max(observed_at) FROM snapshots)), v AS (
  SELECT DISTINCT 'uf' AS facet, uf AS facet_value FROM L WHERE uf IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'modalidade', modalidade FROM L WHERE modalidade IS NOT NULL)
SELECT facet, facet_value,
       CAST(row_number() OVER (PARTITION BY facet ORDER BY facet_value) AS INTEGER) AS position
FROM v
