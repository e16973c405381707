-- Each authority's median rank and most deprived area.
-- uses: crosswalk_deprivation
SELECT lad19cd, count(*) AS area_rows, median(imd19) AS median_imd19, min(imd19) AS lowest_imd19,
       first(lsoa21cd ORDER BY imd19 NULLS LAST, lsoa21cd NULLS LAST) AS most_deprived_area
FROM crosswalk_deprivation
GROUP BY ALL
