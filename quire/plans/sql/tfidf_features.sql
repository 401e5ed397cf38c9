-- Non-zero TF-IDF weight of each book and bucket.
WITH tf AS (@hashed_term_counts@), idf AS (@idf_weights@)
SELECT tf.file_name, tf.bucket, tf.tf * idf.idf AS weight FROM tf JOIN idf USING (bucket) WHERE tf.tf * idf.idf <> 0
