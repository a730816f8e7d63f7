-- Latest listings priced from 100000 to 300000, or unpriced.
WITH L AS (SELECT DISTINCT * FROM snapshots WHERE observed_at = (SELECT max(observed_at) FROM snapshots)), b AS (SELECT coalesce(max(preco), 0) > 0 AS active FROM L)
SELECT numero_imovel, preco FROM L, b
WHERE NOT b.active OR preco IS NULL OR preco BETWEEN 100000 AND 300000
