-- Characters, line feeds, raw and clean words of each book.
SELECT file_name,
  length(text)::BIGINT AS chars,
  (length(text) - length(replace(text, chr(10), '')))::BIGINT AS line_feeds,
  len(regexp_extract_all(text, '[^ \t\n\r\f]+'))::BIGINT AS raw_words,
  len(regexp_extract_all(lower(regexp_replace(text, '[^a-zA-Z \t\n\x0B\f\r]', '', 'g')), '[^ \t\n\r\f]+'))::BIGINT AS clean_words
FROM book_texts
