-- The screen, repeated among those who remain for as long as it removes anyone.
-- uses: practice_outlier_screen
WITH RECURSIVE passes AS (
    SELECT 1 AS pass, practice_code, mean_rate, z_score FROM practice_outlier_screen
    UNION ALL
    SELECT pass + 1, practice_code, mean_rate,
           (mean_rate - avg(mean_rate) OVER ()) / nullif(stddev_samp(mean_rate) OVER (), 0)
    FROM (SELECT * FROM passes QUALIFY max(z_score) OVER () > 2)
    WHERE z_score <= 2
)
SELECT practice_code, mean_rate, max(pass) FILTER (z_score > 2) AS removed_in_round,
       max(z_score) FILTER (z_score > 2) AS z_score
FROM passes
GROUP BY practice_code, mean_rate
