-- In- and out-degree of every author of a dated book.
WITH edges AS (@influence_edges@), dated AS (@author_years@),
authors AS (SELECT DISTINCT author FROM dated)
SELECT a.author,
  (SELECT count(*) FROM edges e WHERE e.influenced = a.author)::BIGINT AS in_degree,
  (SELECT count(*) FROM edges e WHERE e.influencer = a.author)::BIGINT AS out_degree
FROM authors a
