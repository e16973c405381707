-- The pairs behind the pollution correlation.
-- uses: practice_means
SELECT drug_category AS subject, round(mean_no2, 9) AS x, mean_rate AS y
FROM practice_means
WHERE drug_category = 'respiratory' AND mean_no2 IS NOT NULL
