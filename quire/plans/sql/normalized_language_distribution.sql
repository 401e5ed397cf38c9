-- Books per trimmed, lower-cased language value.
WITH metadata AS (@book_metadata@),
keyed AS (SELECT lower(regexp_replace(language, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS language_key FROM metadata)
SELECT language_key, count(*)::BIGINT AS count FROM keyed
WHERE language_key IS NOT NULL AND language_key <> '' GROUP BY language_key
