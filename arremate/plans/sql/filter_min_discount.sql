-- Latest listings with a discount of at least 40 (missing counts as 0).
WITH L AS (SELECT DISTINCT * FROM snapshots WHERE observed_at = (SELECT max(observed_at) FROM snapshots))
SELECT numero_imovel, desconto FROM L WHERE coalesce(desconto, 0) >= 40
