-- Practices per authority, and those of them and of their areas without a rank.
-- uses: practice_deprivation, read_lookup_features
SELECT ltla22cd, count(*) AS practices, count(*) - count(imd19) AS unranked_practices,
       count(DISTINCT lsoa21cd) FILTER (imd19 IS NULL) AS unranked_areas
FROM practice_deprivation
LEFT JOIN (
    SELECT lsoa21cd, min(ltla22cd) AS ltla22cd
    FROM read_lookup_features
    WHERE layer = 'authority'
    GROUP BY ALL
) USING (lsoa21cd)
GROUP BY ALL
