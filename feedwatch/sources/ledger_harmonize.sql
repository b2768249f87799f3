-- One shape per ledger write: synonyms merged, times parsed, search text built.
WITH w AS (SELECT DISTINCT * FROM ledger_records),
n AS (
  SELECT url, run_id, seq, nullif(status, '') AS status, nullif("at", '') AS at_, nullif(updated_at, '') AS upd,
         nullif(last_seen_at, '') AS seen, nullif(link_date, '') AS ld,
         coalesce(nullif(file_name, ''), nullif(file, '')) AS fname,
         coalesce(nullif(assunto, ''), nullif(subject, '')) AS subj
  FROM w
),
t AS (
  SELECT *,
    CASE WHEN regexp_full_match(at_, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN try_cast(replace(at_, 'T', ' ') AS TIMESTAMP) END AS t_at,
    CASE WHEN regexp_full_match(upd, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN try_cast(replace(upd, 'T', ' ') AS TIMESTAMP) END AS t_upd,
    CASE WHEN regexp_full_match(seen, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN try_cast(replace(seen, 'T', ' ') AS TIMESTAMP) END AS t_seen
  FROM n
)
SELECT url, run_id, seq, status, t_at AS event_at,
       coalesce(t_upd, t_at, t_seen, TIMESTAMP '2000-01-01 00:00:00') AS recency_at,
       CAST(try_strptime(ld, '%Y-%m-%d') AS DATE) AS link_date,
       fname AS file_name, subj AS subject,
       lower(url || coalesce(fname, '') || coalesce(subj, '')) AS search_text
FROM t
