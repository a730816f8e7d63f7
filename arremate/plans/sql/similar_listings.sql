-- For every priced listing of the newest run, the five closest in price of the same state, city and kind.
WITH l AS (SELECT DISTINCT numero_imovel, uf, cidade, preco, link,
             nullif(lower(regexp_extract(descricao, '(\pL+)', 1)), '') AS kind
           FROM snapshots WHERE observed_at = (SELECT max(observed_at) FROM snapshots) AND isfinite(preco)),
p AS (SELECT a.numero_imovel, a.kind, a.preco, b.numero_imovel AS "similar", b.preco AS similar_preco,
        abs(b.preco - a.preco) AS price_gap, b.link AS similar_link,
        row_number() OVER (PARTITION BY a.numero_imovel ORDER BY abs(b.preco - a.preco), b.numero_imovel) AS position
      FROM l a JOIN l b ON a.uf IS NOT DISTINCT FROM b.uf AND a.cidade IS NOT DISTINCT FROM b.cidade
        AND a.kind IS NOT DISTINCT FROM b.kind AND a.numero_imovel <> b.numero_imovel)
SELECT numero_imovel, CAST(position AS INTEGER) AS position, kind, preco, "similar", similar_preco, price_gap, similar_link
FROM p WHERE position <= 5
