-- Latest listings kept by the default filters (price from 0 to the highest price, or unpriced).
WITH L AS (SELECT DISTINCT * FROM snapshots WHERE observed_at = (SELECT max(observed_at) FROM snapshots)),
b AS (SELECT coalesce(greatest(max(preco), 0.0), 0.0) AS hi FROM L)
SELECT L.* FROM L, b
WHERE NOT (b.hi > 0) OR L.preco IS NULL OR L.preco BETWEEN 0 AND b.hi
