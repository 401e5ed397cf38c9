-- Distinct landed lines holding U+FFFD, a control character or a byte-order mark.
WITH lines AS (SELECT DISTINCT file_path, byte_offset, text FROM text_lines),
r AS (
  SELECT file_path, byte_offset,
    CASE WHEN contains(text, chr(65533)) THEN 'replacement_char'
         WHEN regexp_matches(text, '[\x00-\x08\x0A-\x1F\x7F]') THEN 'control_char'
         WHEN contains(text, chr(65279)) THEN 'byte_order_mark' END AS reason
  FROM lines
)
SELECT * FROM r WHERE reason IS NOT NULL
