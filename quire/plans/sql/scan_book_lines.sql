-- Distinct non-empty lines of book files with their base name.
WITH named AS (
  SELECT DISTINCT file_path, byte_offset, text, string_split(file_path, '/')[-1] AS file_name FROM text_lines
)
SELECT file_name, file_path, byte_offset, text
FROM named
WHERE ends_with(file_name, '.txt') AND NOT (starts_with(file_name, '_') OR starts_with(file_name, '.')) AND text <> ''
