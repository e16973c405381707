-- The most against the least deprived quintile, per drug category.
-- uses: cohort
SELECT drug_category,
       round_even(sum_1 / (10 * count_1), 0) / 10 AS q1_mean,
       round_even(sum_5 / (10 * count_5), 0) / 10 AS q5_mean,
       round_even(100 * sum_1 * count_5 / nullif(sum_5 * count_1, 0), 0) / 100 AS ratio
FROM (
    SELECT drug_category,
           sum(cents) FILTER (imd_quintile = 1) AS sum_1,
           count(cents) FILTER (imd_quintile = 1) AS count_1,
           sum(cents) FILTER (imd_quintile = 5) AS sum_5,
           count(cents) FILTER (imd_quintile = 5) AS count_5
    FROM cohort
    GROUP BY ALL
)
