-- Practices with their board and a quintile among that board's practices.
-- uses: practice_deprivation, practice_dimension
SELECT icb_code AS board, organisation_code AS practice_code, imd19,
       if(imd19 IS NULL, 3, greatest(1, ceil(
           5 * (rank() OVER (PARTITION BY icb_code ORDER BY imd19 NULLS LAST) - 1)
           / greatest(count(imd19) OVER (PARTITION BY icb_code) - 1, 1)
       )))::INT AS imd_quintile
FROM practice_deprivation JOIN practice_dimension USING (organisation_code)
WHERE icb_code IS NOT NULL
