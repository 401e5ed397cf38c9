-- Top five of the 50 smallest file names against the smallest, IDF fitted on those 50.
WITH book_texts AS (SELECT * FROM book_texts ORDER BY file_name LIMIT 50)
SELECT * FROM (@top_similar_books@)
