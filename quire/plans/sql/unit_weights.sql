-- TF-IDF weights of each book divided by the book's norm.
WITH w AS (@tfidf_features@),
n AS (SELECT file_name, sqrt(sum(weight * weight)) AS norm FROM w GROUP BY file_name)
SELECT w.file_name, w.bucket, w.weight / n.norm AS u FROM w JOIN n USING (file_name) WHERE n.norm > 0
