-- The directory after the newest fetched area of each postcode is applied.
-- uses: directory_postcodes, read_lookup_features
SELECT postcode, coalesce(fetched.lsoa21cd, known.lsoa21cd) AS lsoa21cd,
       CASE WHEN known.postcode IS NULL THEN 'inserted'
            WHEN fetched.postcode IS NOT NULL AND fetched.lsoa21cd IS DISTINCT FROM known.lsoa21cd
            THEN 'updated'
            ELSE 'unchanged' END AS action
FROM (SELECT postcode, min(lsoa21cd) AS lsoa21cd FROM directory_postcodes GROUP BY ALL) AS known
FULL JOIN (
    SELECT nullif(upper(regexp_replace(postcode, '^[\s\v\pZ]+|[\s\v\pZ]+$', '', 'g')), '')
               AS postcode,
           last(lsoa21cd ORDER BY fetched_at, page_id, position) AS lsoa21cd
    FROM read_lookup_features JOIN lookup_pages USING (page_id, layer)
    WHERE layer = 'postcode' AND lsoa21cd IS NOT NULL
    GROUP BY 1
) AS fetched USING (postcode)
WHERE postcode IS NOT NULL
