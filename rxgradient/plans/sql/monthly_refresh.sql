-- The facts rebuilt from old and new months together.
-- uses: prescribing=refreshed_rows, build_monthly_facts
SELECT year, month, practice_code, drug_category, items, est_list_size, items_per_1000,
       lsoa21cd, imd19, imd_quintile, mean_no2
FROM build_monthly_facts
