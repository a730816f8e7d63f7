-- Newest run's assets with their last logged values.
WITH L AS (SELECT DISTINCT * FROM snapshots WHERE observed_at = (SELECT max(observed_at) FROM snapshots)), h AS (SELECT DISTINCT * FROM price_history),
st AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY numero_imovel ORDER BY observed_at DESC) AS n FROM h) WHERE n = 1)
SELECT L.numero_imovel, L.preco, L.valor_avaliacao, L.desconto, L.modalidade,
       st.preco AS preco_prev, st.valor_avaliacao AS valor_avaliacao_prev,
       st.desconto AS desconto_prev, st.modalidade AS modalidade_prev,
       st.numero_imovel IS NOT NULL AS seen
FROM L LEFT JOIN st ON L.numero_imovel = st.numero_imovel
