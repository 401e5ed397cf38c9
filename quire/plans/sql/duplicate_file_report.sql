-- Landed book files whose set of (offset, text) lines equals another file's.
WITH lines AS (
  SELECT DISTINCT file_path, byte_offset, text FROM text_lines
  WHERE ends_with(string_split(file_path, '/')[-1], '.txt')
    AND NOT (starts_with(string_split(file_path, '/')[-1], '_') OR starts_with(string_split(file_path, '/')[-1], '.'))
),
content AS (
  SELECT file_path, string_agg(byte_offset::VARCHAR || chr(1) || text, chr(2) ORDER BY byte_offset) AS c
  FROM lines GROUP BY file_path
),
g AS (SELECT c, min(file_path) AS first_path, count(*)::BIGINT AS copies FROM content GROUP BY c HAVING count(*) >= 2)
SELECT x.file_path, string_split(x.file_path, '/')[-1] AS file_name, g.first_path, g.copies
FROM content x JOIN g USING (c)
