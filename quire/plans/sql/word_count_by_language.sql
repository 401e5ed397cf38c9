-- Clean word counts per exact declared language.
WITH metadata AS (@book_metadata@), words AS (@book_words@)
SELECT m.language, w.word, count(*)::BIGINT AS count
FROM words w JOIN metadata m USING (file_name) WHERE m.language IS NOT NULL GROUP BY m.language, w.word
