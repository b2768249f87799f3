-- Each configured history file per feed: present in the latest listing, and the write target (last).
SELECT c.feed, CAST(i - 1 AS INTEGER) AS position, c.history_paths[i] AS history_path,
       EXISTS (SELECT 1 FROM landed_files l
               WHERE l.listed_at = (SELECT max(listed_at) FROM landed_files) AND l.path = c.history_paths[i]) AS "exists",
       i = len(c.history_paths) AS is_target
FROM feed_catalog c, range(1, len(c.history_paths) + 1) t(i)
