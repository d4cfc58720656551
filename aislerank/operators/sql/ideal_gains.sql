-- The discounted gain of a top ten that starts with n hits.
SELECT n, sum(1 / log2(n + 1)) OVER (ORDER BY n) AS ideal FROM range(1, 11) AS ranks(n)
