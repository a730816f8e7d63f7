-- Headline of the latest snapshot.
WITH L AS (SELECT DISTINCT * FROM snapshots WHERE observed_at = (SELECT max(observed_at) FROM snapshots))
SELECT max(observed_at) AS last_update, count(*) AS listings, count(DISTINCT uf) AS states FROM L
