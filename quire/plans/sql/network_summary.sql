-- Dated books, window, edge count and top five authors by each degree.
WITH metrics AS (@author_metrics@), edges AS (@influence_edges@), dated AS (@author_years@)
SELECT 'dated_books' AS section, 'books' AS item, (SELECT count(*) FROM dated)::BIGINT AS value
UNION ALL SELECT 'window', 'years', 10::BIGINT
UNION ALL SELECT 'edges', 'edges', (SELECT count(*) FROM edges)::BIGINT
UNION ALL SELECT * FROM (SELECT 'top_out', author, out_degree FROM metrics ORDER BY out_degree DESC, author LIMIT 5)
UNION ALL SELECT * FROM (SELECT 'top_in', author, in_degree FROM metrics ORDER BY in_degree DESC, author LIMIT 5)
