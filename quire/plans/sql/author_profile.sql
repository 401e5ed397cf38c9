-- Books, dated books, year span and declared languages per exact author.
WITH metadata AS (@book_metadata@)
SELECT author, count(*)::BIGINT AS books, count(year)::BIGINT AS dated_books, min(year) AS first_year,
  max(year) AS last_year, count(DISTINCT language)::BIGINT AS languages
FROM metadata WHERE author IS NOT NULL GROUP BY author
