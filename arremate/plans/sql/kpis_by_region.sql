-- Listing statistics of the latest snapshot per region.
WITH L AS (SELECT DISTINCT * FROM snapshots WHERE observed_at = (SELECT max(observed_at) FROM snapshots))
SELECT f.region, count(*) AS listings, avg(preco) AS mean_price, median(preco) AS median_price,
       avg(desconto) AS mean_discount
FROM L LEFT JOIN feed_sources f ON regexp_replace(L.uf, '^\s+|\s+$', '', 'g') = f.source
GROUP BY f.region
