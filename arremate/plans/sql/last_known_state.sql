-- Newest logged values of every asset.
WITH h AS (SELECT DISTINCT * FROM price_history),
r AS (SELECT *, row_number() OVER (PARTITION BY numero_imovel ORDER BY observed_at DESC) AS n FROM h)
SELECT numero_imovel, observed_at, preco, valor_avaliacao, desconto, modalidade FROM r WHERE n = 1
