-- Number of stored books.
SELECT count(*)::BIGINT AS total_books FROM book_texts
