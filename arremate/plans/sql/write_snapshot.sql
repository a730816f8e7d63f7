-- Stored snapshots: per date only the newest run, each row once.
WITH d AS (SELECT DISTINCT * FROM snapshots),
n AS (SELECT observed_date, max(observed_at) AS newest FROM d GROUP BY observed_date)
SELECT d.* FROM d JOIN n ON d.observed_date = n.observed_date AND d.observed_at = n.newest
