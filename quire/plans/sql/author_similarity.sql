-- For each author, the three other authors whose summed book vectors are most similar.
WITH w AS (@tfidf_features@), md AS (@book_metadata@),
aw AS (SELECT md.author, w.bucket, sum(w.weight) AS weight FROM w JOIN md USING (file_name) WHERE md.author IS NOT NULL GROUP BY 1, 2),
n AS (SELECT author, sqrt(sum(weight * weight)) AS norm FROM aw GROUP BY author),
u AS (SELECT aw.author, aw.bucket, aw.weight / n.norm AS u FROM aw JOIN n USING (author) WHERE n.norm > 0),
authors AS (SELECT DISTINCT author FROM md WHERE author IS NOT NULL),
dots AS (SELECT a.author AS x, b.author AS y, sum(a.u * b.u) AS s FROM u a JOIN u b ON a.bucket = b.bucket AND a.author <> b.author GROUP BY 1, 2),
pairs AS (
  SELECT a.author, b.author AS other_author, round(least(greatest(coalesce(d.s, 0.0), 0.0), 1.0), 6) AS similarity
  FROM authors a JOIN authors b ON a.author <> b.author LEFT JOIN dots d ON d.x = a.author AND d.y = b.author
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY author ORDER BY similarity DESC, other_author) AS rank FROM pairs)
SELECT author, rank::INTEGER AS rank, other_author, similarity FROM ranked WHERE rank <= 3
