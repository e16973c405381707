-- The newest feature of every 2021 area.
SELECT feature ->> '$.properties.LSOA21CD' AS lsoa21cd,
       feature ->> '$.properties.LSOA21NM' AS lsoa21nm,
       feature ->> '$.geometry.type' AS geometry_type,
       feature ->> '$.geometry' AS geometry
FROM (
    SELECT page_id, fetched_at, generate_subscripts(features, 1) AS place,
           unnest(features) AS feature
    FROM (
        SELECT *, json_extract(TRY_CAST(body AS JSON), '$.features[*]') AS features
        FROM boundary_pages
    )
)
WHERE lsoa21cd IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY lsoa21cd ORDER BY fetched_at DESC, page_id DESC, place DESC
) = 1
