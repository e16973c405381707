-- The monthly rates behind each selectable name.
-- uses: practice_directory, monthly_rates
SELECT name, practice_code, year, month, drug_category, items_per_1000
FROM practice_directory JOIN monthly_rates ON practice_code = organisation_code
WHERE year IS NOT NULL AND month IS NOT NULL
