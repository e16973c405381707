-- Every ranked practice's z-score within each drug category.
-- uses: practice_ranks
SELECT drug_category, practice_code, mean_rate,
       (mean_rate - avg(mean_rate) OVER peers) / nullif(stddev_samp(mean_rate) OVER peers, 0)
           AS z_score,
       coalesce(z_score > 2, false) AS excluded
FROM practice_ranks
WINDOW peers AS (PARTITION BY drug_category)
