-- One typed row per feature of the lookup pages.
SELECT page_id, position::INT AS position, layer,
       if(json_type(sent, '$.FID') LIKE '%INT', TRY_CAST(sent ->> '$.FID' AS BIGINT), NULL) AS fid,
       sent ->> '$.LSOA11CD' AS lsoa11cd, sent ->> '$.LSOA11NM' AS lsoa11nm,
       sent ->> '$.LAD19CD' AS lad19cd, sent ->> '$.LAD19NM' AS lad19nm,
       if(json_type(sent, '$.IMD19') LIKE '%INT', TRY_CAST(sent ->> '$.IMD19' AS INT), NULL)
           AS imd19,
       coalesce(sent ->> '$.LSOA21CD', sent ->> '$.lsoa21cd') AS lsoa21cd,
       sent ->> '$.LTLA22CD' AS ltla22cd, sent ->> '$.pcds' AS postcode
FROM (
    SELECT page_id, layer, generate_subscripts(features, 1) AS position,
           json_extract(unnest(features), '$.attributes') AS sent
    FROM (
        SELECT *, json_extract(TRY_CAST(body AS JSON), '$.features[*]') AS features
        FROM lookup_pages
    )
)
