-- Header fields of the current edition of each landed book.
WITH book_texts AS (SELECT file_name, text FROM (@landed_books@))
@book_metadata@
