-- Each stint of an asset in one stage.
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
     OR desconto IS DISTINCT FROM p3 OR modalidade IS DISTINCT FROM p4)), F AS (SELECT * FROM h UNION ALL SELECT * FROM replay), R AS (SELECT observed_at, row_number() OVER (ORDER BY observed_at) AS k FROM
             (SELECT observed_at FROM price_history UNION SELECT observed_at FROM snapshots)),
q AS (SELECT *, lag(modalidade) OVER w AS before, row_number() OVER w AS n
      FROM F WINDOW w AS (PARTITION BY numero_imovel ORDER BY observed_at)),
sti AS (SELECT numero_imovel, observed_at AS started_at, modalidade AS stage,
              lead(observed_at) OVER (PARTITION BY numero_imovel ORDER BY observed_at) AS ended_at
       FROM q WHERE n = 1 OR modalidade IS DISTINCT FROM before)
SELECT sti.numero_imovel, sti.started_at, sti.stage, sti.ended_at,
       CAST(CASE WHEN sti.ended_at IS NOT NULL THEN re.k - rs.k END AS INTEGER) AS runs
FROM sti LEFT JOIN R rs ON rs.observed_at = sti.started_at LEFT JOIN R re ON re.observed_at = sti.ended_at
