-- The headline findings.
-- uses: coverage_counts, inequality_ratios, outlier_practices, pairs=headline_pairs, spearman_tests
SELECT practices, cohort_practices, q1_mean, q5_mean, ratio,
       by_rank.r AS r_imd, by_rank.p AS p_imd, by_air.r AS r_no2, by_air.p AS p_no2,
       (SELECT count(*) FROM outlier_practices) AS outliers
FROM coverage_counts
LEFT JOIN inequality_ratios ON drug_category = 'antidepressants'
LEFT JOIN spearman_tests AS by_rank ON by_rank.subject = 'antidepressants'
LEFT JOIN spearman_tests AS by_air ON by_air.subject = 'respiratory'
