-- Each book's five nearest other books by cosine, ties by name.
WITH u AS (@unit_weights@),
dots AS (
  SELECT a.file_name AS x, b.file_name AS y, sum(a.u * b.u) AS s
  FROM u a JOIN u b ON a.bucket = b.bucket AND a.file_name <> b.file_name GROUP BY 1, 2
),
pairs AS (
  SELECT a.file_name AS file_name, b.file_name AS neighbor, round(least(greatest(coalesce(d.s, 0.0), 0.0), 1.0), 6) AS similarity
  FROM book_texts a JOIN book_texts b ON a.file_name <> b.file_name
  LEFT JOIN dots d ON d.x = a.file_name AND d.y = b.file_name
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY similarity DESC, neighbor) AS rank FROM pairs)
SELECT file_name, rank::INTEGER AS rank, neighbor, similarity FROM ranked WHERE rank <= 5
