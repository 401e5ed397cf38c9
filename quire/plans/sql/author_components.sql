-- Undirected connected component of each author: its smallest member and size.
WITH RECURSIVE e AS (SELECT * FROM (@influence_edges@)),
u AS (SELECT influencer AS a, influenced AS b FROM e UNION SELECT influenced, influencer FROM e),
authors AS (SELECT DISTINCT author FROM (@author_years@)),
reach(src, dst) AS (
  SELECT author, author FROM authors
  UNION
  SELECT r.src, u.b FROM reach r JOIN u ON r.dst = u.a
),
comp AS (SELECT src AS author, min(dst) AS component FROM reach GROUP BY src)
SELECT author, component, count(*) OVER (PARTITION BY component)::BIGINT AS component_size FROM comp
