-- Current record of every registered or listed asset.
WITH L AS (SELECT DISTINCT * FROM snapshots WHERE observed_at = (SELECT max(observed_at) FROM snapshots))
SELECT coalesce(m.numero_imovel, L.numero_imovel) AS numero_imovel,
       L.numero_imovel IS NOT NULL AS listed, L.uf, L.cidade, L.bairro, L.endereco,
       L.modalidade, L.preco, L.valor_avaliacao, L.desconto, L.descricao, L.link
FROM (SELECT DISTINCT numero_imovel FROM asset_meta) m
FULL OUTER JOIN L ON m.numero_imovel = L.numero_imovel
