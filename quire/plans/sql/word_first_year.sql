-- Earliest release year and number of dated books using each clean word.
WITH metadata AS (@book_metadata@), words AS (@book_words@),
pairs AS (SELECT DISTINCT w.word, w.file_name, m.year FROM words w JOIN metadata m USING (file_name) WHERE m.year IS NOT NULL)
SELECT word, min(year) AS first_year, count(*)::BIGINT AS dated_books FROM pairs GROUP BY word
