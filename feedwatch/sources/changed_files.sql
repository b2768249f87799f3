-- Files new, changed, unchanged or deleted between the first and the latest listing.
WITH f AS (
  SELECT DISTINCT listed_at, path, mtime FROM landed_files
  WHERE regexp_extract(lower(file_name), '(\.[^.]*)$', 1) IN ('.csv', '.xlsx') AND NOT starts_with(file_name, '.')
),
p AS (SELECT path, mtime FROM f WHERE listed_at = (SELECT min(listed_at) FROM landed_files)),
c AS (SELECT path, mtime FROM f WHERE listed_at = (SELECT max(listed_at) FROM landed_files))
SELECT coalesce(p.path, c.path) AS path,
       CASE WHEN p.path IS NULL THEN 'new' WHEN c.path IS NULL THEN 'deleted'
            WHEN p.mtime <> c.mtime THEN 'changed' ELSE 'unchanged' END AS change,
       p.mtime AS prev_mtime, c.mtime AS mtime
FROM p FULL OUTER JOIN c ON p.path = c.path
