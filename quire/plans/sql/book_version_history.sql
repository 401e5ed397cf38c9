-- Every edition of each book file, numbered by modification time.
WITH files AS (@landed_files@)
SELECT file_path, file_name, modified_at, landed_at, lines,
  row_number() OVER (PARTITION BY file_name ORDER BY modified_at, file_path)::INTEGER AS version, is_current
FROM files
WHERE ends_with(file_name, '.txt') AND NOT (starts_with(file_name, '_') OR starts_with(file_name, '.'))
