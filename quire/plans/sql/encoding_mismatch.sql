-- Books declaring ASCII with non-ASCII characters, or holding U+FFFD.
WITH metadata AS (@book_metadata@),
scored AS (
  SELECT b.file_name, m.encoding,
    length(regexp_replace(b.text, '[\x00-\x7F]', '', 'g'))::BIGINT AS non_ascii,
    (length(b.text) - length(replace(b.text, chr(65533), '')))::BIGINT AS replacement
  FROM book_texts b JOIN metadata m USING (file_name) WHERE b.text IS NOT NULL
)
SELECT * FROM scored
WHERE (lower(trim(encoding)) IN ('ascii', 'us-ascii') AND non_ascii > 0) OR replacement > 0
