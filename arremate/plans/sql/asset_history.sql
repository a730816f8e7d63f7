-- Stored log of every listed asset, numbered in time order.
WITH L AS (SELECT DISTINCT * FROM snapshots WHERE observed_at = (SELECT max(observed_at) FROM snapshots)), h AS (SELECT DISTINCT * FROM price_history)
SELECT h.numero_imovel,
       CAST(row_number() OVER (PARTITION BY h.numero_imovel ORDER BY h.observed_at) AS INTEGER) AS seq,
       h.observed_date, h.preco, h.valor_avaliacao, h.desconto, h.modalidade
FROM h WHERE h.numero_imovel IN (SELECT numero_imovel FROM L)
