-- Default price range of the latest snapshot.
WITH L AS (SELECT DISTINCT * FROM snapshots WHERE observed_at = (SELECT max(observed_at) FROM snapshots))
SELECT 0.0::DOUBLE AS lo, coalesce(greatest(max(preco), 0.0), 0.0) AS hi,
       coalesce(greatest(max(preco), 0.0), 0.0) > 0 AS active FROM L
