-- Latest listings in SP or MG at second auction or direct online sale.
WITH L AS (SELECT DISTINCT * FROM snapshots WHERE observed_at = (SELECT max(observed_at) FROM snapshots))
SELECT numero_imovel, uf, modalidade FROM L
WHERE uf IN ('SP', 'MG') AND modalidade IN ('2º Leilão', 'Venda Direta Online')
