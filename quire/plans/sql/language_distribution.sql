-- Books per exact declared language.
WITH metadata AS (@book_metadata@)
SELECT language, count(*)::BIGINT AS count FROM metadata WHERE language IS NOT NULL GROUP BY language
