-- Named areas in five equal-count groups, least deprived first.
-- uses: crosswalk_deprivation, read_boundaries
SELECT fid, lsoa11cd, lsoa11nm, lsoa21cd, imd19, lsoa21nm,
       ntile(5) OVER (
           ORDER BY imd19 DESC NULLS LAST, lsoa11cd NULLS LAST, lsoa21cd NULLS LAST, fid
       )::INT AS imd_quintile
FROM crosswalk_deprivation LEFT JOIN read_boundaries USING (lsoa21cd)
