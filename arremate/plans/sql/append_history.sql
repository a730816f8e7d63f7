-- The whole log after the newest run is appended.
WITH L AS (SELECT DISTINCT * FROM snapshots WHERE observed_at = (SELECT max(observed_at) FROM snapshots)), h AS (SELECT DISTINCT * FROM price_history),
st AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY numero_imovel ORDER BY observed_at DESC) AS n FROM h) WHERE n = 1), new_rows AS (
SELECT L.numero_imovel, L.observed_at, L.observed_date, L.preco, L.valor_avaliacao, L.desconto, L.modalidade
FROM L LEFT JOIN st ON L.numero_imovel = st.numero_imovel
WHERE st.numero_imovel IS NULL OR L.preco IS DISTINCT FROM st.preco
   OR L.valor_avaliacao IS DISTINCT FROM st.valor_avaliacao
   OR L.desconto IS DISTINCT FROM st.desconto OR L.modalidade IS DISTINCT FROM st.modalidade)
SELECT * FROM h UNION ALL SELECT * FROM new_rows
