-- First four digits on the Release Date line of each stored book.
SELECT file_name,
  CAST(nullif(regexp_extract(text, 'Release Date:[^\n\r\x{85}\x{2028}\x{2029}]*?([0-9]{4})', 1), '') AS INTEGER) AS year
FROM book_texts
