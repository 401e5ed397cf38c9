-- Lines that occur more or less often in an edition than in the one before it.
WITH lines AS (
  SELECT DISTINCT file_path, byte_offset, text, modified_at, string_split(file_path, '/')[-1] AS name FROM text_lines WHERE text <> ''
),
books AS (SELECT * FROM lines WHERE ends_with(name, '.txt') AND NOT (starts_with(name, '_') OR starts_with(name, '.'))),
editions AS (
  SELECT file_path, lag(file_path) OVER (PARTITION BY name ORDER BY modified_at, file_path) AS previous_path
  FROM (SELECT file_path, name, max(modified_at) AS modified_at FROM books GROUP BY ALL)
),
signed AS (
  SELECT e.file_path, previous_path, text, 1 AS s FROM editions e JOIN books b USING (file_path) WHERE previous_path IS NOT NULL
  UNION ALL SELECT e.file_path, previous_path, text, -1 FROM editions e JOIN books b ON b.file_path = previous_path
)
SELECT file_path, previous_path, text, sum(s)::BIGINT AS change FROM signed GROUP BY ALL HAVING sum(s) <> 0
