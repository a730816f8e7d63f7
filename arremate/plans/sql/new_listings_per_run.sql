-- Per archived run: new, returning and gone assets.
WITH s AS (SELECT DISTINCT numero_imovel, observed_at, observed_date FROM snapshots),
R AS (SELECT observed_at, observed_date, row_number() OVER (ORDER BY observed_at) AS k
      FROM (SELECT DISTINCT observed_at, observed_date FROM s)),
x AS (SELECT s.numero_imovel, R.k FROM s JOIN R USING (observed_at)),
known AS (SELECT numero_imovel FROM price_history UNION SELECT numero_imovel FROM asset_meta),
y AS (SELECT x.*, lag(k) OVER (PARTITION BY numero_imovel ORDER BY k) AS prevk,
             x.numero_imovel IN (SELECT numero_imovel FROM known) AS kn FROM x),
per AS (SELECT k, count(*) FILTER (WHERE NOT kn AND prevk IS NULL) AS new_assets,
               count(*) FILTER (WHERE (kn OR prevk IS NOT NULL) AND (prevk IS NULL OR prevk < k - 1)) AS returning_assets
        FROM y GROUP BY k),
gone AS (SELECT b.k, count(*) AS g FROM x a JOIN R b ON b.k = a.k + 1
         WHERE NOT EXISTS (SELECT 1 FROM x c WHERE c.numero_imovel = a.numero_imovel AND c.k = a.k + 1)
         GROUP BY b.k)
SELECT R.observed_at, R.observed_date, coalesce(per.new_assets, 0) AS new_assets,
       CASE WHEN R.k > 1 THEN coalesce(per.returning_assets, 0) END AS returning_assets,
       CASE WHEN R.k > 1 THEN coalesce(gone.g, 0) END AS gone_assets
FROM R LEFT JOIN per USING (k) LEFT JOIN gone USING (k)
