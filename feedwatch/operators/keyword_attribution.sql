-- Current ledger records attributed to every feed whose keyword their search text holds, unless an exclude keyword is present.
WITH w AS (SELECT DISTINCT * FROM ledger_records),
last AS (SELECT * FROM w QUALIFY row_number() OVER (PARTITION BY url ORDER BY run_id DESC, seq DESC) = 1),
n AS (
  SELECT url, nullif(status, '') AS status,
         nullif("at", '') AS at_, nullif(updated_at, '') AS upd, nullif(last_seen_at, '') AS seen,
         coalesce(nullif(file_name, ''), nullif(file, '')) AS fname,
         coalesce(nullif(assunto, ''), nullif(subject, '')) AS subj,
         (nullif(status, '') IS NOT NULL OR nullif("at", '') IS NOT NULL OR nullif(updated_at, '') IS NOT NULL
          OR nullif(last_seen_at, '') IS NOT NULL OR nullif(link_date, '') IS NOT NULL OR nullif(file, '') IS NOT NULL
          OR nullif(file_name, '') IS NOT NULL OR nullif(subject, '') IS NOT NULL OR nullif(assunto, '') IS NOT NULL
          OR file_size IS NOT NULL) AS has_fields
  FROM last
),
t AS (
  SELECT *, lower(url || coalesce(fname, '') || coalesce(subj, '')) AS search_text,
    coalesce(
      CASE WHEN regexp_full_match(upd, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN try_cast(replace(upd, 'T', ' ') AS TIMESTAMP) END,
      CASE WHEN regexp_full_match(at_, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN try_cast(replace(at_, 'T', ' ') AS TIMESTAMP) END,
      CASE WHEN regexp_full_match(seen, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN try_cast(replace(seen, 'T', ' ') AS TIMESTAMP) END,
      TIMESTAMP '2000-01-01 00:00:00') AS recency_at
  FROM n WHERE has_fields
)
SELECT t.url, f.feed, t.status, t.recency_at
FROM t JOIN feed_catalog f
  ON len(list_filter(f.keywords, lambda k: contains(t.search_text, lower(k)))) > 0
 AND len(list_filter(f.exclude_keywords, lambda k: contains(t.search_text, lower(k)))) = 0
