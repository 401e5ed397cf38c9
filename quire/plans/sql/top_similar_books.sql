-- The five books most similar to the smallest file name.
WITH s AS (SELECT file_name, round(similarity, 6) AS similarity FROM (@cosine_to_target@))
SELECT row_number() OVER (ORDER BY similarity DESC, file_name)::INTEGER AS rank, file_name, similarity
FROM s ORDER BY similarity DESC, file_name LIMIT 5
