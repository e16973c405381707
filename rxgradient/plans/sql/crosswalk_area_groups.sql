-- Groups of areas, found by following every chain of pairs to its end.
WITH RECURSIVE pairs AS (
    SELECT DISTINCT * FROM area_crosswalk WHERE lsoa11cd IS NOT NULL AND lsoa21cd IS NOT NULL
), reach AS (
    SELECT lsoa11cd, lsoa11cd AS reached FROM pairs
    UNION
    SELECT reach.lsoa11cd, sibling.lsoa11cd
    FROM reach
    JOIN pairs ON pairs.lsoa11cd = reach.reached
    JOIN pairs AS sibling ON sibling.lsoa21cd = pairs.lsoa21cd
), grouped AS (
    SELECT * FROM pairs
    JOIN (SELECT lsoa11cd, min(reached) AS group_code FROM reach GROUP BY ALL) USING (lsoa11cd)
)
SELECT lsoa21cd, group_code, areas_2011, areas_2021,
       CASE WHEN areas_2011 = 1 AND areas_2021 = 1 THEN 'unchanged'
            WHEN areas_2011 = 1 THEN 'split'
            WHEN areas_2021 = 1 THEN 'merged'
            ELSE 'redrawn' END AS change,
       min_imd19, max_imd19
FROM (SELECT DISTINCT lsoa21cd, group_code FROM grouped)
JOIN (
    SELECT group_code, count(DISTINCT lsoa11cd) AS areas_2011,
           count(DISTINCT lsoa21cd) AS areas_2021,
           min(imd19) AS min_imd19, max(imd19) AS max_imd19
    FROM grouped LEFT JOIN deprivation USING (lsoa11cd)
    GROUP BY ALL
) USING (group_code)
