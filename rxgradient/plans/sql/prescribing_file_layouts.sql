-- Each file's width, board columns and regional records.
-- uses: file_lines, file_records
SELECT file_id, resource_name, coalesce(len(lines[1]), 0)::INT AS column_count,
       coalesce(array_to_string(
           [name FOR name IN lines[1] IF regexp_matches(lower(name), 'icb|commissioner')], '|'
       ), '') AS filter_columns,
       coalesce(records, 0) AS records, coalesce(matched, 0) AS matched_records
FROM file_lines
LEFT JOIN (
    SELECT file_id, count(*) AS records, count(*) FILTER (in_region) AS matched
    FROM file_records
    GROUP BY file_id
) USING (file_id)
