-- Each asset's logged values as they stood on 2025-09-30.
WITH h AS (SELECT DISTINCT * FROM price_history WHERE observed_date <= DATE '2025-09-30'),
r AS (SELECT *, row_number() OVER (PARTITION BY numero_imovel ORDER BY observed_at DESC) AS n FROM h)
SELECT numero_imovel, observed_at, preco, valor_avaliacao, desconto, modalidade FROM r WHERE n = 1
