-- Every data record with its header, and whether a board column names the home region.
-- uses: file_lines
SELECT *,
       len([
           1 FOR place IN range(1, len(header) + 1)
           IF regexp_matches(header[place], 'icb|commissioner')
              AND regexp_matches(lower(fields[place]), 'staffordshire|qnc')
       ]) > 0 AS in_region
FROM (
    SELECT file_id, resource_name, [lower(name) FOR name IN lines[1]] AS header,
           unnest(lines[2:]) AS fields
    FROM file_lines
)
