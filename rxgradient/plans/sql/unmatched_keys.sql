-- The areas and postcodes without a 2021 area.
-- uses: crosswalk_deprivation, locate_practices
SELECT 'area' AS kind, lsoa11cd AS unmatched_key, lad19cd AS owner
FROM crosswalk_deprivation
WHERE lsoa21cd IS NULL
UNION ALL
SELECT 'postcode', postcode, organisation_code FROM locate_practices WHERE lsoa21cd IS NULL
