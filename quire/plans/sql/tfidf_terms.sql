-- Unhashed TF-IDF of each word in each book.
WITH words AS (@book_words@),
postings AS (SELECT word, file_name, count(*) AS tf FROM words GROUP BY word, file_name),
df AS (SELECT word, count(*) AS df FROM postings GROUP BY word),
m AS (SELECT count(*) AS m FROM book_texts)
SELECT p.file_name, p.word, p.tf * ln((m.m + 1.0) / (df.df + 1.0)) AS tfidf
FROM postings p JOIN df USING (word), m
