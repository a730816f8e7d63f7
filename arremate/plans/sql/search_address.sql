-- Latest listings whose neighbourhood and address mention 'jardim'.
WITH L AS (SELECT DISTINCT * FROM snapshots WHERE observed_at = (SELECT max(observed_at) FROM snapshots))
SELECT numero_imovel FROM L
WHERE regexp_matches(lower(coalesce(bairro, '') || ' ' || coalesce(endereco, '')), 'jardim')
