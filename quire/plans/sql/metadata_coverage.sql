-- Field coverage and year range over the metadata of every stored book.
WITH metadata AS (@book_metadata@)
SELECT count(*)::BIGINT AS total_books, count(title)::BIGINT AS with_title, count(author)::BIGINT AS with_author,
  count(year)::BIGINT AS with_year, count(language)::BIGINT AS with_language,
  min(year) AS min_year, max(year) AS max_year
FROM metadata
