-- Book pairs behind each influence edge and its smallest year gap.
WITH dated AS (@author_years@)
SELECT a.author AS influencer, b.author AS influenced, count(*)::BIGINT AS book_pairs, min(b.year - a.year)::INTEGER AS min_gap
FROM dated a JOIN dated b ON a.author <> b.author AND b.year - a.year > 0 AND b.year - a.year <= 10
GROUP BY a.author, b.author
