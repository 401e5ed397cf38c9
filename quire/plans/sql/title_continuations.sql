-- Titles joined with the indented lines after them.
WITH found AS (SELECT file_name, title, regexp_extract(text, 'Title:[ \t\n\x0B\f\r]*([^\n\r\x{85}\x{2028}\x{2029}]+?)\r?\n((?:[ \t][^\n]*[^ \t\n\x0B\f\r][^\n]*(?:\n|$))*)', 2) AS more
  FROM (@book_metadata@) JOIN book_texts USING (file_name) WHERE title IS NOT NULL)
SELECT file_name, title, array_to_string(list_transform([title] || string_split(regexp_replace(more, '\n$', ''), chr(10)), lambda x: trim(x, E' \t\n\x0B\f\r')), ' ') AS full_title
FROM found WHERE more <> ''
