-- Postings: occurrences of each clean word in each book.
WITH words AS (@book_words@)
SELECT word, file_name, count(*)::BIGINT AS count FROM words GROUP BY word, file_name
