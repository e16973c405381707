-- The facts of the home region and authority, summed up by quintile and category.
-- uses: prescribing=filter_region, deprivation=regional_deprivation, placed_rates
-- uses: air_quality_by_month
SELECT imd_quintile, drug_category, count(DISTINCT practice_code) AS practices,
       count(DISTINCT practice_code) FILTER (imd19 IS NOT NULL) AS ranked_practices,
       sum(items)::BIGINT AS items,
       round_even(sum(cents) FILTER (imd19 IS NOT NULL) / count(cents + imd19), 0) / 100
           AS avg_rate,
       avg(mean_no2) AS mean_no2
FROM placed_rates LEFT JOIN air_quality_by_month USING (year, month)
GROUP BY ALL
