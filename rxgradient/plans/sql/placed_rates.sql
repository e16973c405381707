-- Monthly rates with their practice's area, rank and quintile, and the rate in hundredths.
-- uses: monthly_rates, practice_deprivation
SELECT * EXCLUDE (organisation_code), round(items_per_1000 * 100)::BIGINT AS cents
FROM monthly_rates LEFT JOIN practice_deprivation ON practice_code = organisation_code
