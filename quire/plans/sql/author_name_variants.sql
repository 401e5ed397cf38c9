-- Books whose author is also written in another case, spacing or Unicode form.
WITH named AS (SELECT file_name, author, trim(lower(nfc_normalize(author)), E' \t\n\x0B\f\r') AS name_key FROM (@book_metadata@) WHERE author IS NOT NULL)
SELECT file_name, author, name_key, count(*) OVER (PARTITION BY author)::BIGINT AS spelling_books
FROM named WHERE name_key <> '' AND name_key IN (SELECT name_key FROM named GROUP BY name_key HAVING count(DISTINCT author) > 1)
