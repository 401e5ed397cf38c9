-- Current edition text of each landed book.
WITH files AS (@landed_files@),
cur AS (SELECT file_path, file_name, modified_at FROM files WHERE is_current),
lines AS (SELECT DISTINCT file_path, byte_offset, text FROM text_lines)
SELECT c.file_name, string_agg(l.text, chr(10) ORDER BY l.byte_offset) AS text, c.file_path AS source_path, c.modified_at
FROM cur c JOIN lines l USING (file_path) WHERE l.text <> ''
GROUP BY c.file_name, c.file_path, c.modified_at
