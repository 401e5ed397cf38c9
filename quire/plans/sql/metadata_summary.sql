-- Coverage with percentages, year range and the top five languages and authors.
WITH metadata AS (@book_metadata@),
cov AS (
  SELECT count(*)::BIGINT AS total_books, count(title)::BIGINT AS with_title, count(author)::BIGINT AS with_author,
    count(year)::BIGINT AS with_year, count(language)::BIGINT AS with_language, min(year) AS min_year, max(year) AS max_year
  FROM metadata
),
items AS (
  SELECT 'total_books' AS item, total_books AS value, total_books AS total FROM cov
  UNION ALL SELECT 'with_title', with_title, total_books FROM cov
  UNION ALL SELECT 'with_author', with_author, total_books FROM cov
  UNION ALL SELECT 'with_year', with_year, total_books FROM cov
  UNION ALL SELECT 'with_language', with_language, total_books FROM cov
)
SELECT 'coverage' AS section, item, value,
  CASE WHEN item = 'total_books' OR total = 0 THEN NULL ELSE round(value::DECIMAL(20,0) * 100 / total::DECIMAL(20,0), 1)::DOUBLE END AS pct
FROM items
UNION ALL SELECT 'year_range', 'min_year', min_year::BIGINT, NULL FROM cov WHERE min_year IS NOT NULL
UNION ALL SELECT 'year_range', 'max_year', max_year::BIGINT, NULL FROM cov WHERE min_year IS NOT NULL
UNION ALL SELECT * FROM (
  SELECT 'top_language', language, count(*)::BIGINT AS c, NULL FROM metadata WHERE language IS NOT NULL
  GROUP BY language ORDER BY c DESC, language LIMIT 5)
UNION ALL SELECT * FROM (
  SELECT 'top_author', author, count(*)::BIGINT AS c, NULL FROM metadata WHERE author IS NOT NULL
  GROUP BY author ORDER BY c DESC, author LIMIT 5)
