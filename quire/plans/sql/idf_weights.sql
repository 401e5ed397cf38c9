-- Smoothed inverse document frequency of every bucket over all books.
WITH tf AS (@hashed_term_counts@),
df AS (SELECT bucket, count(*) AS doc_freq FROM tf GROUP BY bucket),
buckets AS (SELECT range::INTEGER AS bucket FROM range(2000)),
m AS (SELECT count(*) AS m FROM book_texts)
SELECT k.bucket, coalesce(df.doc_freq, 0)::BIGINT AS doc_freq, ln((m.m + 1.0) / (coalesce(df.doc_freq, 0) + 1.0)) AS idf
FROM buckets k LEFT JOIN df USING (bucket), m
