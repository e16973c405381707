-- Ranked 2011 areas with each of their 2021 codes.
SELECT deprivation.*, lsoa21cd
FROM deprivation
LEFT JOIN (SELECT DISTINCT * FROM area_crosswalk WHERE lsoa21cd IS NOT NULL) USING (lsoa11cd)
