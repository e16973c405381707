-- The CSV resources of every successful catalogue response.
SELECT response_id, fetched_at, listed_at, name,
       coalesce(nullif(resource ->> '$.url', ''), resource ->> '$.download_url', '') AS url,
       regexp_replace(name, '[^\pL\pN_]', '_', 'g') AS month_key,
       is_current
FROM (
    SELECT *, coalesce(resource ->> '$.name', '') AS name
    FROM (
        SELECT *, unnest(resources) AS resource, generate_subscripts(resources, 1) AS listed_at
        FROM (
            SELECT response_id, fetched_at, json_extract(doc, '$.result.resources[*]') AS resources,
                   row_number() OVER (ORDER BY fetched_at DESC, response_id DESC) = 1 AS is_current
            FROM (SELECT *, TRY_CAST(body AS JSON) AS doc FROM catalogue_responses)
            WHERE json_extract(doc, '$.success')::VARCHAR = 'true'
        )
    )
)
WHERE lower(resource ->> '$.format') = 'csv'
