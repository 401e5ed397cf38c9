-- One row per base name: non-empty lines ordered by path, offset, joined by LF.
WITH named AS (
  SELECT DISTINCT file_path, byte_offset, text, string_split(file_path, '/')[-1] AS file_name FROM text_lines
), kept AS (
  SELECT * FROM named
  WHERE ends_with(file_name, '.txt') AND NOT (starts_with(file_name, '_') OR starts_with(file_name, '.')) AND text <> ''
)
SELECT file_name, string_agg(text, chr(10) ORDER BY file_path, byte_offset) AS text FROM kept GROUP BY file_name
