-- For each landed book, the five stored books most similar, IDF fitted on the stored books.
WITH idf AS (@idf_weights@),
stored AS (SELECT tf.file_name, tf.bucket, tf.tf * idf.idf AS weight FROM (@hashed_term_counts@) tf JOIN idf USING (bucket)),
landed_tf AS (
  WITH book_texts AS (SELECT file_name, text FROM (@landed_books@))
  SELECT * FROM (@hashed_term_counts@)
),
landed AS (SELECT tf.file_name, tf.bucket, tf.tf * idf.idf AS weight FROM landed_tf tf JOIN idf USING (bucket)),
sn AS (SELECT file_name, sqrt(sum(weight * weight)) AS norm FROM stored GROUP BY file_name),
ln_ AS (SELECT file_name, sqrt(sum(weight * weight)) AS norm FROM landed GROUP BY file_name),
dots AS (
  SELECT l.file_name AS x, s.file_name AS y, sum(l.weight * s.weight) AS dot
  FROM landed l JOIN stored s USING (bucket) GROUP BY 1, 2
),
names AS (SELECT file_name FROM (@landed_books@)),
pairs AS (
  SELECT a.file_name, b.file_name AS stored_file_name,
    round(CASE WHEN coalesce(la.norm, 0) * coalesce(sb.norm, 0) > 0
               THEN least(greatest(coalesce(d.dot, 0.0) / (la.norm * sb.norm), 0.0), 1.0) ELSE 0.0 END, 6) AS similarity
  FROM names a JOIN book_texts b ON true
  LEFT JOIN dots d ON d.x = a.file_name AND d.y = b.file_name
  LEFT JOIN ln_ la ON la.file_name = a.file_name LEFT JOIN sn sb ON sb.file_name = b.file_name
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY similarity DESC, stored_file_name) AS rank FROM pairs)
SELECT file_name, rank::INTEGER AS rank, stored_file_name, similarity FROM ranked WHERE rank <= 5
