-- Each practice's rank and quintile before and after the fetched features are merged in.
-- uses: practice_deprivation, read_lookup_features
WITH fetched AS (
    SELECT lsoa11cd, last(imd19 ORDER BY fetched_at, page_id, position) AS new_rank
    FROM read_lookup_features JOIN lookup_pages USING (page_id, layer)
    WHERE layer = 'deprivation' AND lsoa11cd IS NOT NULL AND imd19 IS NOT NULL
    GROUP BY ALL
), merged AS (
    SELECT lsoa21cd, min(new_rank) AS imd19_after
    FROM (
        FROM fetched
        UNION ALL
        SELECT lsoa11cd, imd19 FROM deprivation ANTI JOIN fetched USING (lsoa11cd)
    )
    JOIN (
        FROM area_crosswalk
        UNION ALL
        SELECT lsoa11cd, lsoa21cd FROM read_lookup_features WHERE layer = 'crosswalk'
    ) USING (lsoa11cd)
    GROUP BY ALL
)
SELECT organisation_code, imd19 AS imd19_before, imd_quintile AS quintile_before, imd19_after,
       if(imd19_after IS NULL, 3, greatest(1, ceil(
           5 * (rank() OVER (ORDER BY imd19_after NULLS LAST) - 1)
           / greatest(count(imd19_after) OVER () - 1, 1)
       )))::INT AS quintile_after
FROM practice_deprivation LEFT JOIN merged USING (lsoa21cd)
