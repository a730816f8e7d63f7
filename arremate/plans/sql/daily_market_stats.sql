-- Listing statistics per archived run and state.
WITH d AS (SELECT DISTINCT * FROM snapshots)
SELECT observed_at, observed_date, uf, count(*) AS listings, avg(preco) AS mean_price,
       median(preco) AS median_price, avg(desconto) AS mean_discount
FROM d GROUP BY observed_at, observed_date, uf
