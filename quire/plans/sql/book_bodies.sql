-- Each stored book between its marker lines.
WITH begun AS (
  SELECT file_name, text, regexp_matches(text, '(^|\n)\*\*\* (BEGIN|START) OF') AS has_begin,
    CASE WHEN regexp_matches(text, '(^|\n)\*\*\* (BEGIN|START) OF') THEN regexp_replace(text, '(?s)^(.*?\n)??\*\*\* (BEGIN|START) OF[^\n]*(\n|$)', '') ELSE text END AS rest
  FROM book_texts
)
SELECT file_name, regexp_replace(rest, '(?s)(^|\n)\*\*\* END OF.*$', '\1') AS text, has_begin, regexp_matches(rest, '(^|\n)\*\*\* END OF') AS has_end
FROM begun
