-- Median rank and quintile, and the most deprived area, over all areas.
-- uses: area_quintiles
SELECT count(*) AS area_rows, median(imd19) AS median_imd19, min(imd19) AS lowest_imd19,
       first(lsoa21cd ORDER BY imd19 NULLS LAST, lsoa21cd NULLS LAST) AS most_deprived_area,
       round_even(median(imd_quintile), 0)::INT AS imd_quintile
FROM area_quintiles
