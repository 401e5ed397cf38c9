-- Distinct authors pointing to each author, for authors with an incoming edge.
WITH edges AS (@influence_edges@)
SELECT influenced AS author, count(*)::BIGINT AS in_degree FROM edges GROUP BY influenced
