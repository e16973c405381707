-- NO2 exposure against the respiratory rate.
-- uses: pairs=exposure_and_rate, spearman_tests
SELECT coalesce(max(n), 0) AS n, max(r) AS r, max(p) AS p, max(significant) AS significant
FROM spearman_tests
