-- The model's rows for every drug category.
-- uses: build_monthly_facts, category_screens
SELECT drug_category, year, month, practice_code, imd19::DOUBLE AS imd19,
       imd_quintile::DOUBLE AS imd_quintile, mean_no2, mean_pm25, items_per_1000,
       ln(1 + items_per_1000) AS label
FROM build_monthly_facts JOIN category_screens USING (drug_category, practice_code)
WHERE NOT excluded AND items_per_1000 > -1 AND mean_no2 IS NOT NULL AND mean_pm25 IS NOT NULL
