-- The ten authors with most books, ties by author.
WITH metadata AS (@book_metadata@)
SELECT author, count(*)::BIGINT AS count FROM metadata WHERE author IS NOT NULL
GROUP BY author ORDER BY count DESC, author LIMIT 10
