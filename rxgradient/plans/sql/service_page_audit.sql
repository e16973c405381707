-- The status of every service page.
SELECT source, page_id, layer,
       CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
            WHEN json_array_length(doc, '$.features') > 0 THEN 'ok'
            WHEN json_type(doc, '$.error') != 'NULL' THEN 'error'
            ELSE 'empty' END AS status,
       coalesce(json_array_length(doc, '$.features'), 0)::BIGINT AS features
FROM (
    SELECT 'lookup' AS source, page_id, layer, TRY_CAST(body AS JSON) AS doc FROM lookup_pages
    UNION ALL
    SELECT 'boundary', page_id, NULL, TRY_CAST(body AS JSON) FROM boundary_pages
)
