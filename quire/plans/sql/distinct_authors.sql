-- Authors of dated books.
WITH dated AS (@author_years@)
SELECT DISTINCT author FROM dated
