-- Clean words of each stored book, one row per occurrence.
SELECT file_name, unnest(regexp_extract_all(lower(regexp_replace(text, '[^a-zA-Z \t\n\x0B\f\r]', '', 'g')), '[^ \t\n\r\f]+')) AS word
FROM book_texts WHERE text IS NOT NULL
