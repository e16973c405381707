-- Each sensor file's status, header cells and data cells.
SELECT file_name, regexp_replace(file_name, '_[^_]*$', '') AS station,
       [lower(name) FOR name IN lines[5]] AS header, lines[6:] AS data,
       CASE WHEN coalesce(len(lines), 0) = 0 THEN 'empty'
            WHEN regexp_matches(content, '^[\s\pZ]*<!') THEN 'html'
            WHEN len(lines) < 6 THEN 'no_rows'
            WHEN len(lines[5]) = 1 THEN 'one_column'
            WHEN list_max([len(cells) FOR cells IN lines[6:]]) > len(lines[5]) THEN 'malformed'
            ELSE 'ok' END AS status
FROM (
    SELECT *, [
        [
            regexp_replace(trim(cell, '"'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
            FOR cell IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1)
        ]
        FOR line IN string_split(content, chr(10))
        IF regexp_matches(line, '[^\s\pZ]')
    ] AS lines
    FROM sensor_files
)
