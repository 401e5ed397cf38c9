-- Cosine of every book against the smallest file name.
WITH w AS (@tfidf_features@),
target AS (SELECT min(file_name) AS t FROM book_texts),
tw AS (SELECT bucket, weight FROM w WHERE file_name = (SELECT t FROM target)),
norms AS (SELECT file_name, sqrt(sum(weight * weight)) AS norm FROM w GROUP BY file_name),
tnorm AS (SELECT sqrt(sum(weight * weight)) AS n FROM tw),
dots AS (SELECT w.file_name, sum(w.weight * tw.weight) AS dot FROM w JOIN tw USING (bucket) GROUP BY w.file_name)
SELECT b.file_name,
  CASE WHEN coalesce(n.norm, 0) * (SELECT n FROM tnorm) > 0 THEN coalesce(d.dot, 0) / (n.norm * (SELECT n FROM tnorm)) ELSE 0.0 END AS similarity
FROM book_texts b LEFT JOIN dots d USING (file_name) LEFT JOIN norms n USING (file_name)
WHERE b.file_name <> (SELECT t FROM target)
