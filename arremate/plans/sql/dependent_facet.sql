-- Per saved search, distinct cities within its states.
WITH L AS (SELECT DISTINCT * FROM snapshots WHERE observed_at = (SELECT max(observed_at) FROM snapshots)), s AS (SELECT spec_id, ufs FROM search_specs),
c AS (
  SELECT DISTINCT s.spec_id, L.cidade FROM s JOIN L
    ON (len(s.ufs) = 0 OR list_contains(s.ufs, L.uf))
  WHERE L.cidade IS NOT NULL)
SELECT spec_id, cidade,
       CAST(row_number() OVER (PARTITION BY spec_id ORDER BY cidade) AS INTEGER) AS position
FROM c
