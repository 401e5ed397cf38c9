-- Ordered similarity tokens of each book: non-letter runs become one space,
-- lower-cased, split at each single white-space character (trailing empty
-- tokens dropped), default English stop words removed.
WITH cleaned AS (
  SELECT file_name, lower(regexp_replace(text, '[^a-zA-Z \t\n\x0B\f\r]+', ' ', 'g')) AS s
  FROM book_texts WHERE text IS NOT NULL
), split AS (
  SELECT file_name,
    CASE WHEN s = '' THEN ['']
         WHEN regexp_replace(s, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
         ELSE regexp_split_to_array(regexp_replace(s, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END AS words
  FROM cleaned
), kept AS (
  SELECT file_name, list_filter(words, lambda w: NOT list_contains(@stop_words@, w)) AS tokens FROM split
)
SELECT file_name, unnest(range(0, len(tokens)))::INTEGER AS position, unnest(tokens) AS token FROM kept
