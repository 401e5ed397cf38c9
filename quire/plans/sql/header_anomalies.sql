-- Books with a missing, incomplete or miscased header or an impossible year.
WITH metadata AS (@book_metadata@),
flags AS (
  SELECT m.file_name,
    (m.title IS NULL AND m.author IS NULL AND m.language IS NULL AND m.encoding IS NULL AND m.release_date = '') AS no_header,
    m.title IS NULL AS missing_title, m.author IS NULL AS missing_author, m.year IS NULL AS missing_year,
    coalesce(m.year < 1971 OR m.year > 2026, false) AS year_out_of_range,
    len(regexp_extract_all(b.text, '(?:^|\n)(?:[Tt][Ii][Tt][Ll][Ee]|[Aa][Uu][Tt][Hh][Oo][Rr]|[Rr][Ee][Ll][Ee][Aa][Ss][Ee] [Dd][Aa][Tt][Ee]|[Ll][Aa][Nn][Gg][Uu][Aa][Gg][Ee]):'))
      > len(regexp_extract_all(b.text, '(?:^|\n)(?:Title|Author|Release Date|Language):')) AS miscased_label
  FROM metadata m JOIN book_texts b USING (file_name)
  WHERE b.text IS NOT NULL
)
SELECT * FROM flags
WHERE no_header OR missing_title OR missing_author OR missing_year OR year_out_of_range OR miscased_label
