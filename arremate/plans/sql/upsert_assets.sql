-- Registry after the newest run.
WITH L AS (SELECT DISTINCT * FROM snapshots WHERE observed_at = (SELECT max(observed_at) FROM snapshots))
SELECT coalesce(L.numero_imovel, m.numero_imovel) AS numero_imovel,
       CASE WHEN L.numero_imovel IS NOT NULL THEN L.uf ELSE m.uf END AS uf,
       CASE WHEN L.numero_imovel IS NOT NULL THEN L.cidade ELSE m.cidade END AS cidade,
       CASE WHEN L.numero_imovel IS NOT NULL THEN L.bairro ELSE m.bairro END AS bairro,
       CASE WHEN L.numero_imovel IS NOT NULL THEN L.endereco ELSE m.endereco END AS endereco,
       CASE WHEN L.numero_imovel IS NOT NULL THEN L.descricao ELSE m.descricao END AS descricao,
       CASE WHEN L.numero_imovel IS NOT NULL THEN L.link ELSE m.link END AS link,
       coalesce(m.first_seen, L.observed_date) AS first_seen,
       CASE WHEN L.numero_imovel IS NOT NULL THEN L.observed_date ELSE m.last_seen END AS last_seen
FROM asset_meta m FULL OUTER JOIN L ON m.numero_imovel = L.numero_imovel
