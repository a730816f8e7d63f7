-- Listing statistics of the latest snapshot per modalidade.
WITH L AS (SELECT DISTINCT * FROM snapshots WHERE observed_at = (SELECT max(observed_at) FROM snapshots))
SELECT modalidade, count(*) AS listings, avg(preco) AS mean_price, median(preco) AS median_price,
       avg(desconto) AS mean_discount
FROM L GROUP BY modalidade
