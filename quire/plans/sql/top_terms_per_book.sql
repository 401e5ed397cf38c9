-- Each book's ten highest TF-IDF words, ties by word.
WITH weights AS (@tfidf_terms@),
ranked AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY tfidf DESC, word) AS rank FROM weights)
SELECT file_name, rank::INTEGER AS rank, word, tfidf FROM ranked WHERE rank <= 10
