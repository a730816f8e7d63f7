-- Registry as it stood after the newest run on or before 2 January 2026.
WITH s AS (SELECT DISTINCT * FROM snapshots WHERE observed_at <=
           (SELECT max(observed_at) FROM snapshots WHERE observed_date <= DATE '2026-01-02')),
a AS (SELECT numero_imovel, arg_max_null(uf, observed_at) AS uf, arg_max_null(cidade, observed_at) AS cidade,
             arg_max_null(bairro, observed_at) AS bairro, arg_max_null(endereco, observed_at) AS endereco,
             arg_max_null(descricao, observed_at) AS descricao, arg_max_null(link, observed_at) AS link,
             min(observed_date) AS first_date, arg_max_null(observed_date, observed_at) AS last_date
      FROM s GROUP BY numero_imovel)
SELECT coalesce(a.numero_imovel, m.numero_imovel) AS numero_imovel,
       CASE WHEN a.numero_imovel IS NOT NULL THEN a.uf ELSE m.uf END AS uf,
       CASE WHEN a.numero_imovel IS NOT NULL THEN a.cidade ELSE m.cidade END AS cidade,
       CASE WHEN a.numero_imovel IS NOT NULL THEN a.bairro ELSE m.bairro END AS bairro,
       CASE WHEN a.numero_imovel IS NOT NULL THEN a.endereco ELSE m.endereco END AS endereco,
       CASE WHEN a.numero_imovel IS NOT NULL THEN a.descricao ELSE m.descricao END AS descricao,
       CASE WHEN a.numero_imovel IS NOT NULL THEN a.link ELSE m.link END AS link,
       coalesce(m.first_seen, a.first_date) AS first_seen,
       CASE WHEN a.numero_imovel IS NOT NULL THEN a.last_date ELSE m.last_seen END AS last_seen
FROM asset_meta m FULL OUTER JOIN a ON m.numero_imovel = a.numero_imovel
