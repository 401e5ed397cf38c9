-- Clean word counts over the lines of each base name's current edition.
WITH files AS (@landed_files@),
cur AS (SELECT file_path FROM files WHERE is_current),
lines AS (SELECT DISTINCT file_path, byte_offset, text FROM text_lines WHERE file_path IN (SELECT file_path FROM cur)),
words AS (SELECT unnest(regexp_extract_all(lower(regexp_replace(text, '[^a-zA-Z \t\n\x0B\f\r]', '', 'g')), '[^ \t\n\r\f]+')) AS word FROM lines)
SELECT word, count(*)::BIGINT AS count FROM words GROUP BY word
