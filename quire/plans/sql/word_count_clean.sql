-- Clean word counts over distinct lines of non-hidden landed files.
WITH named AS (
  SELECT DISTINCT file_path, byte_offset, text, string_split(file_path, '/')[-1] AS name FROM text_lines
), kept AS (
  SELECT text FROM named WHERE NOT (starts_with(name, '_') OR starts_with(name, '.'))
), words AS (
  SELECT unnest(regexp_extract_all(lower(regexp_replace(text, '[^a-zA-Z \t\n\x0B\f\r]', '', 'g')), '[^ \t\n\r\f]+')) AS word
  FROM kept
)
SELECT word, count(*)::BIGINT AS count FROM words GROUP BY word
