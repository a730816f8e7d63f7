-- Each change of appraised value.
WITH s AS (SELECT DISTINCT numero_imovel, observed_at, observed_date, preco, valor_avaliacao, desconto, modalidade FROM snapshots), h AS (SELECT DISTINCT * FROM price_history),
st AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY numero_imovel ORDER BY observed_at DESC) AS n FROM h) WHERE n = 1), u AS (
  SELECT numero_imovel, observed_at, observed_date, preco, valor_avaliacao, desconto, modalidade, 0 AS pri FROM s
  UNION ALL
  SELECT numero_imovel, observed_at, NULL, preco, valor_avaliacao, desconto, modalidade, 1 FROM st),
rq AS (
  SELECT *, lag(preco) OVER w AS p1, lag(valor_avaliacao) OVER w AS p2, lag(desconto) OVER w AS p3,
         lag(modalidade) OVER w AS p4, row_number() OVER w AS n
  FROM u WINDOW w AS (PARTITION BY numero_imovel ORDER BY observed_at, pri DESC)),
replay AS (
  SELECT numero_imovel, observed_at, observed_date, preco, valor_avaliacao, desconto, modalidade FROM rq
  WHERE pri = 0 AND (n = 1 OR preco IS DISTINCT FROM p1 OR valor_avaliacao IS DISTINCT FROM p2
     OR desconto IS DISTINCT FROM p3 OR modalidade IS DISTINCT FROM p4)), F AS (SELECT * FROM h UNION ALL SELECT * FROM replay), q AS (SELECT *, lag(valor_avaliacao) OVER (PARTITION BY numero_imovel ORDER BY observed_at) AS old_value FROM F)
SELECT numero_imovel, observed_at, old_value, valor_avaliacao AS new_value,
       CASE WHEN old_value <> 0 THEN 100.0 * (valor_avaliacao - old_value) / old_value END AS change_pct
FROM q WHERE old_value IS NOT NULL AND valor_avaliacao IS NOT NULL AND old_value <> valor_avaliacao
