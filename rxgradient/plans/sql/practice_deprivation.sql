-- Each practice's rank and quintile. An edge lies below a rank exactly when its position is less
-- than the number of practices ranked lower.
-- uses: locate_practices, crosswalk_deprivation
SELECT *,
       if(imd19 IS NULL, 3, greatest(1, ceil(
           5 * (rank() OVER (ORDER BY imd19 NULLS LAST) - 1)
           / greatest(count(imd19) OVER () - 1, 1)
       )))::INT AS imd_quintile
FROM (
    SELECT organisation_code, lsoa21cd, min(imd19) AS imd19
    FROM locate_practices LEFT JOIN crosswalk_deprivation USING (lsoa21cd)
    GROUP BY ALL
)
