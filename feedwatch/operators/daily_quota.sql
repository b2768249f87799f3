-- Today's downloaded or recovered current ledger records of daily feeds, against the quota of 8.
WITH w AS (SELECT DISTINCT * FROM ledger_records),
last AS (SELECT * FROM w QUALIFY row_number() OVER (PARTITION BY url ORDER BY run_id DESC, seq DESC) = 1),
t AS (
  SELECT url, nullif(status, '') AS status,
         lower(url || coalesce(coalesce(nullif(file_name, ''), nullif(file, '')), '') || coalesce(coalesce(nullif(assunto, ''), nullif(subject, '')), '')) AS search_text,
         substr(coalesce(nullif("at", ''), nullif(updated_at, ''), nullif(last_seen_at, '')), 1, 19) AS t19
  FROM last
),
k AS (SELECT DISTINCT lower(unnest(keywords)) AS kw FROM feed_catalog WHERE frequency = 'daily')
SELECT count(*) AS arrivals, CAST(8 AS INTEGER) AS quota, count(*) >= 8 AS quota_met
FROM t
WHERE status IN ('downloaded', 'recovered')
  AND regexp_full_match(t19, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}')
  AND CAST(try_cast(replace(t19, 'T', ' ') AS TIMESTAMP) AS DATE) = DATE '2026-06-10'
  AND NOT contains(search_text, 'mensal') AND NOT contains(search_text, 'retroativo')
  AND EXISTS (SELECT 1 FROM k WHERE contains(t.search_text, k.kw))
