-- Books per non-NULL release year.
WITH metadata AS (@book_metadata@)
SELECT year, count(*)::BIGINT AS count FROM metadata WHERE year IS NOT NULL GROUP BY year
