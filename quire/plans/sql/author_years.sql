-- Distinct dated books: an Author value and an inline release year.
SELECT DISTINCT file_name, author, year FROM (
  SELECT file_name,
    regexp_extract(text, 'Author:[ \t\n\x0B\f\r]*([^\n\r\x{85}\x{2028}\x{2029}]+?)\r?\n', 1) AS author,
    CAST(nullif(regexp_extract(text, 'Release Date:[^\n\r\x{85}\x{2028}\x{2029}]*?([0-9]{4})', 1), '') AS INTEGER) AS year
  FROM book_texts
) WHERE author <> '' AND year IS NOT NULL
