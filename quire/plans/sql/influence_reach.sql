-- Number of other authors each author reaches through directed influence edges.
WITH RECURSIVE e AS (SELECT * FROM (@influence_edges@)),
reach(src, dst) AS (
  SELECT influencer, influenced FROM e
  UNION
  SELECT r.src, e.influenced FROM reach r JOIN e ON r.dst = e.influencer
),
authors AS (SELECT DISTINCT author FROM (@author_years@))
SELECT a.author, count(DISTINCT r.dst) FILTER (WHERE r.dst <> a.author)::BIGINT AS reach
FROM authors a LEFT JOIN reach r ON r.src = a.author GROUP BY a.author
