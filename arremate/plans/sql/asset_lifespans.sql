-- Per asset: first and last date, runs listed and missed, first and last stage.
WITH s AS (SELECT DISTINCT * FROM snapshots),
R AS (SELECT observed_at, row_number() OVER (ORDER BY observed_at) AS k FROM (SELECT DISTINCT observed_at FROM s)),
x AS (SELECT s.*, R.k FROM s JOIN R USING (observed_at))
SELECT numero_imovel, min(observed_date) AS first_date, max(observed_date) AS last_date,
       CAST(count(*) AS INTEGER) AS runs_listed, CAST(max(k) - min(k) + 1 - count(*) AS INTEGER) AS runs_missed,
       arg_min_null(modalidade, observed_at) AS first_stage, arg_max_null(modalidade, observed_at) AS last_stage
FROM x GROUP BY numero_imovel
