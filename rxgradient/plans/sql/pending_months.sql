-- Offered resources that are not loaded, with the downloads waiting for them.
-- uses: catalogue_resources
SELECT name, month_key, count(file_id) AS files,
       coalesce(sum(octet_length(content)), 0)::BIGINT AS total_bytes
FROM (SELECT DISTINCT name, month_key FROM catalogue_resources WHERE is_current AND name != '')
LEFT JOIN prescribing_files ON resource_name = name
WHERE month_key NOT IN (
    SELECT regexp_replace(resource_name, '[^\pL\pN_]', '_', 'g') FROM prescribing
)
GROUP BY ALL
