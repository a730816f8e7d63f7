-- The stored log without copies or repeated values.
WITH s AS (SELECT DISTINCT * FROM price_history), q AS (
  SELECT *, lag(preco) OVER w AS p1, lag(valor_avaliacao) OVER w AS p2, lag(desconto) OVER w AS p3,
         lag(modalidade) OVER w AS p4, row_number() OVER w AS n
  FROM s WINDOW w AS (PARTITION BY numero_imovel ORDER BY observed_at))
SELECT numero_imovel, observed_at, observed_date, preco, valor_avaliacao, desconto, modalidade FROM q
WHERE n = 1 OR preco IS DISTINCT FROM p1 OR valor_avaliacao IS DISTINCT FROM p2
   OR desconto IS DISTINCT FROM p3 OR modalidade IS DISTINCT FROM p4
