-- What landing every downloaded resource comes to.
-- uses: prescribing_file_layouts, regional_records
SELECT resource_name,
       CASE WHEN kept > 0 THEN 'landed' WHEN has_board THEN 'no_matches'
            ELSE 'no_filter_columns' END AS status,
       coalesce(kept, 0) AS row_count, items
FROM (
    SELECT resource_name, bool_or(filter_columns != '') AS has_board
    FROM prescribing_file_layouts
    GROUP BY ALL
)
LEFT JOIN (
    SELECT resource_name, count(*) AS kept, sum(items)::BIGINT AS items
    FROM regional_records
    GROUP BY ALL
) USING (resource_name)
