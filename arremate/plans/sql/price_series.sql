-- Price and appraisal of every listed asset at its logged change points.
WITH L AS (SELECT DISTINCT * FROM snapshots WHERE observed_at = (SELECT max(observed_at) FROM snapshots)), h AS (SELECT DISTINCT * FROM price_history)
SELECT numero_imovel, observed_at, observed_date, preco, valor_avaliacao
FROM h WHERE numero_imovel IN (SELECT numero_imovel FROM L)
