-- Tokens per hash bucket of each book.
WITH t AS (@similarity_tokens@), b AS (@token_buckets@)
SELECT t.file_name, b.bucket, count(*)::BIGINT AS tf FROM t JOIN b USING (token) GROUP BY t.file_name, b.bucket
