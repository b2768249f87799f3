-- Report files of the latest listing: .csv and .xlsx, dot-files skipped.
SELECT DISTINCT path, feed, file_name, regexp_extract(lower(file_name), '(\.[^.]*)$', 1) AS ext, mtime, length, is_history
FROM landed_files
WHERE listed_at = (SELECT max(listed_at) FROM landed_files)
  AND regexp_extract(lower(file_name), '(\.[^.]*)$', 1) IN ('.csv', '.xlsx')
  AND NOT starts_with(file_name, '.')
