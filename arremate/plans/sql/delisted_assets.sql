-- Assets absent from the newest run, with last sighting and outage flag.
WITH N AS (SELECT * FROM snapshots WHERE observed_at = (SELECT max(observed_at) FROM snapshots)),
a AS (SELECT numero_imovel, arg_max_null(observed_date, observed_at) AS last_date, arg_max_null(uf, observed_at) AS uf
      FROM snapshots GROUP BY numero_imovel),
k AS (SELECT coalesce(a.numero_imovel, m.numero_imovel) AS numero_imovel,
             CASE WHEN a.numero_imovel IS NOT NULL THEN a.last_date ELSE m.last_seen END AS last_seen,
             CASE WHEN a.numero_imovel IS NOT NULL THEN a.uf ELSE m.uf END AS uf
      FROM a FULL OUTER JOIN asset_meta m ON a.numero_imovel = m.numero_imovel),
p AS (SELECT DISTINCT regexp_replace(uf, '^\s+|\s+$', '', 'g') AS u FROM N WHERE uf IS NOT NULL)
SELECT numero_imovel, last_seen, uf,
       CASE WHEN uf IS NULL THEN NULL ELSE regexp_replace(uf, '^\s+|\s+$', '', 'g') NOT IN (SELECT u FROM p) END AS source_outage
FROM k WHERE numero_imovel NOT IN (SELECT numero_imovel FROM N)
