-- Ledger writes per run by outcome.
WITH w AS (SELECT DISTINCT url, run_id, seq, nullif(status, '') AS status FROM ledger_records)
SELECT run_id, count(*) AS writes,
       count(*) FILTER (WHERE status = 'downloaded') AS downloaded,
       count(*) FILTER (WHERE status = 'recovered') AS recovered,
       count(*) FILTER (WHERE status = 'ignored_before_cutoff') AS ignored,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('downloaded', 'recovered', 'ignored_before_cutoff')) AS other,
       count(*) FILTER (WHERE starts_with(url, 'manual://drive/')) AS manual
FROM w GROUP BY run_id
