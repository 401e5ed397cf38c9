-- The stored book that shares most five-word shingles with each delivered edition.
WITH editions AS (
  SELECT file_path AS name, string_agg(text, chr(10) ORDER BY byte_offset) AS text FROM (SELECT DISTINCT file_path, byte_offset, text FROM edition_lines) GROUP BY file_path
),
texts AS (SELECT 'edition' AS kind, name, text FROM editions UNION ALL SELECT 'book', file_name, text FROM book_texts WHERE text IS NOT NULL),
words AS (SELECT kind, name, regexp_extract_all(lower(regexp_replace(text, '[^a-zA-Z \t\n\x0B\f\r]', '', 'g')), '[^ \t\n\r\f]+') AS w FROM texts),
shingles AS (
  SELECT DISTINCT kind, name, hash(w[i], w[i + 1], w[i + 2], w[i + 3], w[i + 4]) AS s
  FROM (SELECT kind, name, w, unnest(range(1, len(w) - 3)) AS i FROM words WHERE len(w) >= 5)
),
sizes AS (SELECT kind, name, count(*) AS n FROM shingles GROUP BY ALL),
common AS (
  SELECT e.name AS file_path, b.name AS file_name, count(*) AS o
  FROM shingles e JOIN shingles b ON e.s = b.s AND e.kind = 'edition' AND b.kind = 'book' GROUP BY ALL
),
scores AS (
  SELECT file_path, file_name, o / (e.n + b.n - o) AS jaccard
  FROM common JOIN sizes e ON e.name = file_path AND e.kind = 'edition' JOIN sizes b ON b.name = file_name AND b.kind = 'book'
),
best AS (SELECT * FROM scores WHERE jaccard >= 0.5 QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY jaccard DESC, file_name) = 1)
SELECT name AS file_path, file_name, jaccard FROM editions LEFT JOIN best ON file_path = name
