-- Log-likelihood ratio of each pair of adjacent clean words, for pairs above chance.
WITH lists AS (
  SELECT regexp_extract_all(lower(regexp_replace(text, '[^a-zA-Z \t\n\x0B\f\r]', '', 'g')), '[^ \t\n\r\f]+') AS w
  FROM book_texts WHERE text IS NOT NULL
),
pairs AS (SELECT w[i] AS a, w[i + 1] AS b FROM (SELECT w, unnest(range(1, len(w))) AS i FROM lists WHERE len(w) >= 2)),
counts AS (SELECT a, b, count(*)::DOUBLE AS o FROM pairs GROUP BY ALL),
cells AS (
  SELECT a, b, o, sum(o) OVER () AS n, sum(o) OVER (PARTITION BY a) AS r, sum(o) OVER (PARTITION BY b) AS c FROM counts
),
parts AS (
  SELECT a, b, o, n, r, c, unnest([[o, r * c], [r - o, r * (n - c)], [c - o, (n - r) * c], [n - r - c + o, (n - r) * (n - c)]]) AS cell FROM cells
)
SELECT a AS first_word, b AS second_word, o::BIGINT AS count,
  2 * sum(CASE WHEN cell[1] > 0 THEN cell[1] * ln(cell[1] * n / cell[2]) ELSE 0 END) AS score
FROM parts WHERE o * n > r * c GROUP BY a, b, o HAVING score >= 10.83
