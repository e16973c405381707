-- Mean rate and NO2 per ranked practice and drug category.
-- uses: cohort, air_quality_by_month
SELECT practice_code, drug_category, count(cents) AS rated_rows,
       sum(cents) / (100 * count(cents)) AS mean_rate, avg(mean_no2) AS mean_no2,
       imd19, imd_quintile
FROM cohort LEFT JOIN air_quality_by_month USING (year, month)
GROUP BY ALL
HAVING count(cents) > 0
