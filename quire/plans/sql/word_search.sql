-- Books containing both 'the' and 'and', scored by the words' TF-IDF.
WITH weights AS (@tfidf_terms@),
hits AS (SELECT file_name, count(*) AS n, sum(tfidf) AS score FROM weights WHERE word IN ('the', 'and') GROUP BY file_name)
SELECT file_name, score FROM hits WHERE n = 2
