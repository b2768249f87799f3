-- Feeds with an existing history file or at least one listed report file.
WITH latest AS (SELECT * FROM landed_files WHERE listed_at = (SELECT max(listed_at) FROM landed_files)),
h AS (SELECT DISTINCT c.feed FROM feed_catalog c, unnest(c.history_paths) AS u(p) JOIN latest l ON l.path = u.p),
f AS (SELECT DISTINCT feed FROM latest
      WHERE feed IS NOT NULL AND regexp_extract(lower(file_name), '(\.[^.]*)$', 1) IN ('.csv', '.xlsx') AND NOT starts_with(file_name, '.'))
SELECT coalesce(h.feed, f.feed) AS feed, h.feed IS NOT NULL AS has_history, f.feed IS NOT NULL AS has_files
FROM h FULL OUTER JOIN f ON h.feed = f.feed
