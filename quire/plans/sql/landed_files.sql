-- Every landed file of either table with its line count and whether it has text.
WITH lines AS (SELECT DISTINCT file_path, byte_offset, text, modified_at FROM text_lines),
summary AS (
  SELECT file_path, max(modified_at) AS modified_at, count(*) AS lines, bool_or(text <> '') AS has_text
  FROM lines GROUP BY file_path
),
paths AS (SELECT file_path FROM summary UNION SELECT file_path FROM landing_files),
files AS (
  SELECT p.file_path, string_split(p.file_path, '/')[-1] AS file_name, l.file_path IS NOT NULL AS listed,
    coalesce(s.modified_at, l.modified_at) AS modified_at, l.landed_at,
    coalesce(s.lines, 0)::BIGINT AS lines, coalesce(s.has_text, false) AS has_text
  FROM paths p LEFT JOIN summary s USING (file_path) LEFT JOIN landing_files l USING (file_path)
),
current AS (
  SELECT file_path FROM (
    SELECT file_path, row_number() OVER (PARTITION BY file_name ORDER BY modified_at DESC, file_path DESC) AS r
    FROM files
    WHERE has_text AND ends_with(file_name, '.txt') AND NOT (starts_with(file_name, '_') OR starts_with(file_name, '.'))
  ) WHERE r = 1
)
SELECT f.*, f.file_path IN (SELECT file_path FROM current) AS is_current FROM files f
