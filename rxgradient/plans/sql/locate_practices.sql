-- Each practice's 2021 area.
-- uses: directory_postcodes, practice_postcodes
SELECT organisation_code, postcode, min(lsoa21cd) AS lsoa21cd
FROM practice_postcodes LEFT JOIN directory_postcodes USING (postcode)
GROUP BY ALL
