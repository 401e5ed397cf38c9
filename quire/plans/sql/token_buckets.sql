-- Hash bucket of each distinct similarity token: MurmurHash3 x86_32 of its
-- bytes with seed 42, read as a signed 32-bit integer, modulo 2000 made
-- non-negative.  Tokens hold only ASCII letters, so a byte is ascii(char).
WITH toks AS (SELECT DISTINCT token FROM (@similarity_tokens@)),
bytes AS (
  SELECT token, strlen(token) AS n,
    list_transform(range(1, strlen(token) + 5), lambda p: ascii(substr(token, p, 1))::HUGEINT) AS b
  FROM toks
),
blocks AS (
  SELECT token, n, b,
    list_transform(range(0, n // 4), lambda i: b[4 * i + 1] + b[4 * i + 2] * 256 + b[4 * i + 3] * 65536 + b[4 * i + 4] * 16777216) AS blk
  FROM bytes
),
body AS (
  SELECT token, n, b,
    list_reduce(list_prepend(42::HUGEINT, blk), lambda h, k: (((((((xor(h, ((((((((k) * (3432918353) % 4294967296)) << 15) | ((((k) * (3432918353) % 4294967296)) >> 17)) % 4294967296)) * (461845907) % 4294967296))) << 13) | ((xor(h, ((((((((k) * (3432918353) % 4294967296)) << 15) | ((((k) * (3432918353) % 4294967296)) >> 17)) % 4294967296)) * (461845907) % 4294967296))) >> 19)) % 4294967296)) * (5) % 4294967296) + 3864292196) % 4294967296) AS h
  FROM blocks
),
tail AS (
  SELECT token, n,
    CASE WHEN n % 4 = 0 THEN h
      ELSE xor(h, (((((((((CASE WHEN n % 4 >= 1 THEN b[(n // 4) * 4 + 1] ELSE 0 END + CASE WHEN n % 4 >= 2 THEN b[(n // 4) * 4 + 2] * 256 ELSE 0 END + CASE WHEN n % 4 >= 3 THEN b[(n // 4) * 4 + 3] * 65536 ELSE 0 END)) * (3432918353) % 4294967296)) << 15) | (((((CASE WHEN n % 4 >= 1 THEN b[(n // 4) * 4 + 1] ELSE 0 END + CASE WHEN n % 4 >= 2 THEN b[(n // 4) * 4 + 2] * 256 ELSE 0 END + CASE WHEN n % 4 >= 3 THEN b[(n // 4) * 4 + 3] * 65536 ELSE 0 END)) * (3432918353) % 4294967296)) >> 17)) % 4294967296)) * (461845907) % 4294967296)) END AS h
  FROM body
),
f1 AS (SELECT token, xor(h, n::HUGEINT) AS h FROM tail),
f2 AS (SELECT token, ((xor(h, h >> 16)) * (2246822507) % 4294967296) AS h FROM f1),
f3 AS (SELECT token, ((xor(h, h >> 13)) * (3266489909) % 4294967296) AS h FROM f2),
f4 AS (SELECT token, xor(h, h >> 16) AS h FROM f3),
signed AS (SELECT token, CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END AS h FROM f4)
SELECT token, (((h % 2000) + 2000) % 2000)::INTEGER AS bucket FROM signed
