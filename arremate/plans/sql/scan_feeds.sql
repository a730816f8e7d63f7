-- Per run, source and chunk: the accepted download with the smallest attempt.
WITH m AS (SELECT DISTINCT fetch_id, run_at, source, chunk, attempt, fetched_at, http_status, path, length
           FROM feed_files),
ok AS (SELECT *, row_number() OVER (PARTITION BY run_at, source, chunk
                                    ORDER BY attempt, fetched_at, fetch_id) AS n
       FROM m WHERE http_status = 200 AND length > 200)
SELECT ok.run_at, ok.source, f.source_ord, ok.chunk, ok.fetch_id, ok.attempt, ok.fetched_at,
       ok.path, ok.length
FROM ok JOIN feed_sources f ON ok.source = f.source
WHERE ok.n = 1
