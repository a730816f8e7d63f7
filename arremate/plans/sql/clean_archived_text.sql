-- Archived snapshots with 'nan' text as null, each row once.
WITH d AS (SELECT DISTINCT * FROM snapshots)
SELECT numero_imovel, uf, nullif(cidade, 'nan') AS cidade, nullif(bairro, 'nan') AS bairro,
       nullif(endereco, 'nan') AS endereco, preco, valor_avaliacao, desconto,
       nullif(modalidade, 'nan') AS modalidade, nullif(descricao, 'nan') AS descricao,
       nullif(link, 'nan') AS link, observed_at, observed_date
FROM d
