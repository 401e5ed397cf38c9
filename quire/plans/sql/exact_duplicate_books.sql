-- Books whose whole text equals another book's.
WITH g AS (
  SELECT text, min(file_name) AS first_file_name, count(*)::BIGINT AS copies
  FROM book_texts WHERE text IS NOT NULL GROUP BY text HAVING count(*) >= 2
)
SELECT b.file_name, g.first_file_name, g.copies FROM book_texts b JOIN g ON b.text = g.text
