-- Distinct authors each author points to, for authors with an outgoing edge.
WITH edges AS (@influence_edges@)
SELECT influencer AS author, count(*)::BIGINT AS out_degree FROM edges GROUP BY influencer
