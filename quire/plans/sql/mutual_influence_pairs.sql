-- Author pairs with influence edges in both directions.
WITH edges AS (@influence_edges@)
SELECT e.influencer AS author_a, e.influenced AS author_b FROM edges e
JOIN edges r ON r.influencer = e.influenced AND r.influenced = e.influencer
WHERE e.influencer < e.influenced
