-- Status of every landed file: hidden, not_txt, empty, current or superseded.
WITH files AS (@landed_files@)
SELECT file_path, file_name, listed, lines,
  CASE WHEN starts_with(file_name, '_') OR starts_with(file_name, '.') THEN 'hidden'
       WHEN NOT ends_with(file_name, '.txt') THEN 'not_txt'
       WHEN NOT has_text THEN 'empty'
       WHEN is_current THEN 'current'
       ELSE 'superseded' END AS status
FROM files
