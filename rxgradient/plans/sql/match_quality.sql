-- Matched and unmatched rows at each step.
-- uses: crosswalk_deprivation, practice_deprivation, placed_rates
SELECT *, total - matched AS unmatched
FROM (
    SELECT 'crosswalk' AS stage, count(*) AS total, count(lsoa21cd) AS matched
    FROM crosswalk_deprivation
    UNION ALL
    SELECT 'postcode', count(*), count(lsoa21cd) FROM practice_deprivation
    UNION ALL
    SELECT 'rank', count(*), count(imd19) FROM practice_deprivation
    UNION ALL
    SELECT 'facts', count(*), count(lsoa21cd) FROM placed_rates
)
