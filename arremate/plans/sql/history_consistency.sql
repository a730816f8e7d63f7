-- Assets where the stored log and registry disagree or the log holds repeats.
WITH cnt AS (SELECT numero_imovel, count(*) AS n FROM price_history GROUP BY 1),
d AS (SELECT DISTINCT * FROM price_history),
q AS (SELECT *, row_number() OVER w AS k, lag(preco) OVER w AS p1, lag(valor_avaliacao) OVER w AS p2,
             lag(desconto) OVER w AS p3, lag(modalidade) OVER w AS p4
      FROM d WINDOW w AS (PARTITION BY numero_imovel ORDER BY observed_at)),
per AS (SELECT numero_imovel, count(*) AS nd, max(observed_date) AS maxd,
               count(*) FILTER (WHERE k > 1 AND preco IS NOT DISTINCT FROM p1 AND valor_avaliacao IS NOT DISTINCT FROM p2
                                AND desconto IS NOT DISTINCT FROM p3 AND modalidade IS NOT DISTINCT FROM p4) AS repeats
        FROM q GROUP BY 1),
l AS (SELECT cnt.numero_imovel, cnt.n, per.nd, per.maxd, per.repeats FROM cnt JOIN per USING (numero_imovel)),
j AS (SELECT coalesce(l.numero_imovel, m.numero_imovel) AS numero_imovel,
             l.numero_imovel IS NOT NULL AND m.numero_imovel IS NULL AS no_registry,
             m.numero_imovel IS NOT NULL AND l.numero_imovel IS NULL AS no_log,
             coalesce(l.n - l.nd, 0) AS stored_twice, coalesce(l.repeats, 0) AS repeats,
             m.numero_imovel IS NOT NULL AND (coalesce(m.last_seen < l.maxd, false) OR coalesce(m.last_seen < m.first_seen, false)) AS seen_backwards
      FROM l FULL OUTER JOIN asset_meta m ON l.numero_imovel = m.numero_imovel)
SELECT * FROM j WHERE no_registry OR no_log OR stored_twice > 0 OR repeats > 0 OR seen_backwards
