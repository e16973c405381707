-- The fact table with one deprivation context for all rows.
-- uses: monthly_rates, area_quintiles, air_quality_by_month
SELECT monthly_rates.*,
       (SELECT round_even(median(imd_quintile), 0)::INT FROM area_quintiles) AS imd_quintile,
       (SELECT median(imd19) FROM area_quintiles) AS median_imd19,
       (SELECT first(lsoa21cd ORDER BY imd19 NULLS LAST, lsoa21cd NULLS LAST) FROM area_quintiles)
           AS lsoa21cd,
       air_quality_by_month.* EXCLUDE (year, month)
FROM monthly_rates LEFT JOIN air_quality_by_month USING (year, month)
WHERE EXISTS (FROM area_quintiles)
