-- Practice codes and names with an antidepressant z-score above 2.
-- uses: cohort
SELECT practice_code, practice_name, rate AS antidep_rate_per_1000,
       (rate - avg(rate) OVER ()) / nullif(stddev_samp(rate) OVER (), 0) AS z_score,
       imd19, imd_quintile
FROM (
    SELECT practice_code, practice_name, imd19, imd_quintile, sum(cents) / (100 * count(*)) AS rate
    FROM cohort
    WHERE drug_category = 'antidepressants' AND practice_name IS NOT NULL AND cents IS NOT NULL
    GROUP BY ALL
)
QUALIFY z_score > 2
