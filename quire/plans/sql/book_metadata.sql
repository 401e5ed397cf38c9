-- Header fields of each stored book; Java's '.' and '\s' spelled out for RE2.
SELECT
  file_name,
  nullif(regexp_extract(text, 'Title:[ \t\n\x0B\f\r]*([^\n\r\x{85}\x{2028}\x{2029}]+?)\r?\n', 1), '') AS title,
  nullif(regexp_extract(text, 'Author:[ \t\n\x0B\f\r]*([^\n\r\x{85}\x{2028}\x{2029}]+?)\r?\n', 1), '') AS author,
  CAST(nullif(regexp_extract(
    regexp_extract(text, 'Release Date:[ \t\n\x0B\f\r]*([^\n\r\x{85}\x{2028}\x{2029}]+?)(?:\r?\n|\[)', 1),
    '([0-9]{4})', 1), '') AS INTEGER) AS year,
  nullif(regexp_extract(text, 'Language:[ \t\n\x0B\f\r]*([^\n\r\x{85}\x{2028}\x{2029}]+?)\r?\n', 1), '') AS language,
  nullif(regexp_extract(text, 'Character set encoding:[ \t\n\x0B\f\r]*([^\n\r\x{85}\x{2028}\x{2029}]+?)\r?\n', 1), '') AS encoding,
  regexp_extract(text, 'Release Date:[ \t\n\x0B\f\r]*([^\n\r\x{85}\x{2028}\x{2029}]+?)(?:\r?\n|\[)', 1) AS release_date
FROM book_texts
