-- The two newest runs compared asset by asset.
WITH s AS (SELECT DISTINCT * FROM snapshots),
r AS (SELECT DISTINCT observed_at FROM s ORDER BY observed_at DESC LIMIT 2),
B AS (SELECT * FROM s WHERE observed_at = (SELECT max(observed_at) FROM r)),
A AS (SELECT * FROM s WHERE observed_at = (SELECT min(observed_at) FROM r)),
j AS (SELECT coalesce(A.numero_imovel, B.numero_imovel) AS numero_imovel, A.numero_imovel IS NOT NULL AS ina,
             B.numero_imovel IS NOT NULL AS inb,
             list_filter([CASE WHEN A.preco IS DISTINCT FROM B.preco THEN 'preco' END,
                          CASE WHEN A.valor_avaliacao IS DISTINCT FROM B.valor_avaliacao THEN 'valor_avaliacao' END,
                          CASE WHEN A.desconto IS DISTINCT FROM B.desconto THEN 'desconto' END,
                          CASE WHEN A.modalidade IS DISTINCT FROM B.modalidade THEN 'modalidade' END],
                         lambda x: x IS NOT NULL) AS diff
      FROM A FULL OUTER JOIN B ON A.numero_imovel = B.numero_imovel)
SELECT numero_imovel,
       CASE WHEN NOT ina THEN 'new' WHEN NOT inb THEN 'removed' WHEN len(diff) > 0 THEN 'changed'
            ELSE 'unchanged' END AS status,
       CASE WHEN ina AND inb THEN diff ELSE []::VARCHAR[] END AS changed_fields
FROM j
