-- Each run's start as Brasilia wall-clock time (UTC-3), whole seconds, and its date.
WITH r AS (SELECT DISTINCT run_at FROM feed_files),
s AS (SELECT run_at, to_timestamp(floor(epoch(run_at)) - 10800) AT TIME ZONE 'UTC' AS observed_at FROM r)
SELECT run_at, observed_at, CAST(observed_at AS DATE) AS observed_date FROM s
