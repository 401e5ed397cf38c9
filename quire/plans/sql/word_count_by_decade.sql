-- Clean word counts per release decade.
SELECT (year - year % 10)::INTEGER AS decade, word, count(*)::BIGINT AS count
FROM (@book_metadata@) m JOIN (@book_words@) w USING (file_name)
WHERE year IS NOT NULL GROUP BY ALL
