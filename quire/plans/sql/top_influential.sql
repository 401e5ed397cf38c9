-- The five authors with the highest out-degree.
WITH metrics AS (@author_metrics@)
SELECT * FROM metrics ORDER BY out_degree DESC, author LIMIT 5
