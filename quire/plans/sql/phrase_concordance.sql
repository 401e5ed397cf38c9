-- Each place where "of the" stands in a stored book, with five words on both sides.
WITH words AS (SELECT file_name, regexp_extract_all(text, '[^ \t\n\r\f]+') AS w FROM book_texts WHERE text IS NOT NULL),
forms AS (SELECT file_name, w, list_transform(w, lambda x: lower(regexp_replace(x, '[^a-zA-Z]', '', 'g'))) AS p FROM words),
places AS (SELECT file_name, w, p, unnest(range(1, len(w))) AS i FROM forms)
SELECT file_name, (i - 1)::BIGINT AS position, array_to_string(w[greatest(i - 5, 1):i - 1], ' ') AS before,
  array_to_string(w[i:i + 1], ' ') AS match, array_to_string(w[i + 2:i + 6], ' ') AS after
FROM places WHERE p[i] = 'of' AND p[i + 1] = 'the'
