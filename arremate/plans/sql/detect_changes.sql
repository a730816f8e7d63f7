-- Newest run's assets that are new to the log or changed.
WITH L AS (SELECT DISTINCT * FROM snapshots WHERE observed_at = (SELECT max(observed_at) FROM snapshots)), h AS (SELECT DISTINCT * FROM price_history),
st AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY numero_imovel ORDER BY observed_at DESC) AS n FROM h) WHERE n = 1), j AS (
  SELECT L.numero_imovel, L.observed_at, st.numero_imovel IS NOT NULL AS seen, list_filter([CASE WHEN L.preco IS DISTINCT FROM st.preco THEN 'preco' END,
                    CASE WHEN L.valor_avaliacao IS DISTINCT FROM st.valor_avaliacao THEN 'valor_avaliacao' END,
                    CASE WHEN L.desconto IS DISTINCT FROM st.desconto THEN 'desconto' END,
                    CASE WHEN L.modalidade IS DISTINCT FROM st.modalidade THEN 'modalidade' END], lambda x: x IS NOT NULL) AS diff
  FROM L LEFT JOIN st ON L.numero_imovel = st.numero_imovel)
SELECT numero_imovel, observed_at, CASE WHEN seen THEN 'changed' ELSE 'new' END AS kind,
       CASE WHEN seen THEN diff ELSE []::VARCHAR[] END AS changed_fields
FROM j WHERE NOT seen OR len(diff) > 0
