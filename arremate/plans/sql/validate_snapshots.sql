-- Quality figures per archived run.
WITH t AS (SELECT observed_at, count(*) AS row_count FROM snapshots GROUP BY 1),
d AS (SELECT DISTINCT * FROM snapshots),
dk AS (SELECT observed_at, numero_imovel, count(*) AS c FROM d GROUP BY 1, 2),
rk AS (SELECT observed_at, count(*) FILTER (WHERE c > 1) AS repeated_keys FROM dk GROUP BY 1),
dd AS (SELECT observed_at, count(*) AS n_distinct, count(*) FILTER (WHERE preco IS NULL) AS null_price,
              count(*) FILTER (WHERE cidade = 'nan' OR bairro = 'nan' OR endereco = 'nan' OR modalidade = 'nan'
                                 OR descricao = 'nan' OR link = 'nan') AS nan_text
       FROM d GROUP BY 1),
g AS (SELECT r.observed_at, f.source, f.source_ord FROM (SELECT DISTINCT observed_at FROM d) r, feed_sources f),
c AS (SELECT observed_at, regexp_replace(uf, '^\s+|\s+$', '', 'g') AS source, count(*) AS n FROM d WHERE uf IS NOT NULL GROUP BY 1, 2),
m AS (SELECT g.observed_at, list(g.source ORDER BY g.source_ord) FILTER (WHERE c.n IS NULL) AS missing
      FROM g LEFT JOIN c USING (observed_at, source) GROUP BY 1)
SELECT t.observed_at, t.row_count, t.row_count - dd.n_distinct AS repeated_rows, rk.repeated_keys,
       dd.null_price, dd.nan_text, coalesce(m.missing, []::VARCHAR[]) AS missing_sources
FROM t JOIN dd USING (observed_at) JOIN rk USING (observed_at) LEFT JOIN m USING (observed_at)
