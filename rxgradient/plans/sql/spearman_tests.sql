-- Spearman's test per subject of a relation pairs (subject, x, y). The probability is the finite
-- series for Student's t (Abramowitz and Stegun 26.7.3 and 26.7.4).
WITH ranked AS (
    SELECT subject,
           rank() OVER by_x + count(*) OVER by_x - count(*) OVER (PARTITION BY subject) - 1 AS u,
           rank() OVER by_y + count(*) OVER by_y - count(*) OVER (PARTITION BY subject) - 1 AS v
    FROM pairs
    WINDOW by_x AS (PARTITION BY subject ORDER BY x), by_y AS (PARTITION BY subject ORDER BY y)
), correlated AS (
    SELECT subject, count(*) AS n, sum(u * v) / nullif(sqrt(sum(u * u) * sum(v * v)), 0) AS exact_r
    FROM ranked
    GROUP BY ALL
), tested AS (
    SELECT *, if(n < 3 OR exact_r IS NULL, NULL, greatest(0,
        1 - (n % 2) * 2 / pi() * asin(abs(exact_r)) - abs(exact_r) * coalesce(list_sum([
            exp(lgamma((j + 1) / 2) - lgamma(j / 2 + 1)) / sqrt(pi()) * pow(1 - exact_r ^ 2, j / 2)
            FOR j IN range(n % 2, n - 3, 2)
        ]), 0))) AS exact_p
    FROM correlated
)
SELECT subject, n, round_even(exact_r * 1000, 0) / 1000 AS r,
       round_even(exact_p * 10000, 0) / 10000 AS p, exact_p < 0.05 AS significant,
       CASE WHEN exact_r < 0 THEN 'expected' WHEN exact_r >= 0 THEN 'unexpected' END AS direction
FROM tested
