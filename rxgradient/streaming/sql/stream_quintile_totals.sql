-- Rows, items and spending per month, quintile and drug category.
-- uses: enrich_prescribing, practice_deprivation
SELECT year, month, imd_quintile, drug_category, count(*) AS row_count, sum(items)::BIGINT AS items,
       sum(actual_cost)::DECIMAL(28, 5) AS actual_cost
FROM enrich_prescribing LEFT JOIN practice_deprivation ON practice_code = organisation_code
GROUP BY ALL
