-- Books per exact declared encoding.
WITH metadata AS (@book_metadata@)
SELECT encoding, count(*)::BIGINT AS count FROM metadata WHERE encoding IS NOT NULL GROUP BY encoding
