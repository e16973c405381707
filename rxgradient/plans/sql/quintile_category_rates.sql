-- The cohort's mean rate per quintile and drug category.
-- uses: cohort
SELECT imd_quintile, drug_category, round_even(sum(cents) / count(cents), 0) / 100 AS avg_rate
FROM cohort
GROUP BY ALL
