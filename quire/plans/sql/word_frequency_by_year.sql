-- Clean word counts per release year.
WITH metadata AS (@book_metadata@), words AS (@book_words@)
SELECT m.year, w.word, count(*)::BIGINT AS count
FROM words w JOIN metadata m USING (file_name) WHERE m.year IS NOT NULL GROUP BY m.year, w.word
