-- Distinct author pairs whose dated books lie 1 to 10 years apart.
WITH dated AS (@author_years@)
SELECT DISTINCT a.author AS influencer, b.author AS influenced
FROM dated a JOIN dated b ON a.author <> b.author AND b.year - a.year > 0 AND b.year - a.year <= 10
