-- The five authors with the highest in-degree.
WITH metrics AS (@author_metrics@)
SELECT * FROM metrics ORDER BY in_degree DESC, author LIMIT 5
