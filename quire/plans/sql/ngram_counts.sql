-- Counts of two adjacent clean words within a book.
WITH lists AS (
  SELECT regexp_extract_all(lower(regexp_replace(text, '[^a-zA-Z \t\n\x0B\f\r]', '', 'g')), '[^ \t\n\r\f]+') AS w
  FROM book_texts WHERE text IS NOT NULL
), grams AS (
  SELECT w[i] || ' ' || w[i + 1] AS ngram FROM (SELECT w, unnest(range(1, len(w))) AS i FROM lists WHERE len(w) >= 2)
)
SELECT ngram, count(*)::BIGINT AS count FROM grams GROUP BY ngram
