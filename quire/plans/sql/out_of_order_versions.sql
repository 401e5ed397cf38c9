-- Book files that landed after a newer edition of the same name.
WITH books AS (
  SELECT file_path, string_split(file_path, '/')[-1] AS file_name, modified_at, landed_at FROM landing_files
),
b AS (SELECT * FROM books WHERE ends_with(file_name, '.txt') AND NOT (starts_with(file_name, '_') OR starts_with(file_name, '.'))),
x AS (
  SELECT f.file_path, f.file_name, f.modified_at, f.landed_at,
    (SELECT max(o.modified_at) FROM b o WHERE o.file_name = f.file_name AND o.landed_at < f.landed_at) AS newest_before
  FROM b f
)
SELECT * FROM x WHERE newest_before > modified_at
