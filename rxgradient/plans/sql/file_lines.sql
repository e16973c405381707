-- Each downloaded file as a list of records, each a list of fields.
-- Bytes are decoded through their hex form: a run of valid UTF-8 stays, anything else is U+FFFD.
WITH patterns AS (
    SELECT '(?:[0-7].|(?:C[2-F]|D.)[89AB].|(?:E0[AB].|ED[89].|E[1-CEF][89AB].)[89AB].'
           || '|(?:F0[9AB].|F48.|F[1-3][89AB].)[89AB].[89AB].)+' AS valid,
           '(?:F0[9AB].|F48.|F[1-3][89AB].)(?:[89AB].)?|E0[AB].|ED[89].|E[1-CEF][89AB].|..'
               AS broken
), decoded AS (
    SELECT file_id, resource_name,
           decode(unhex(coalesce(array_to_string([
               if(regexp_full_match(run, valid), run, 'EFBFBD')
               FOR run IN regexp_extract_all(
                   regexp_replace(hex(content), '^EFBBBF', ''), valid || '|' || broken)
           ], ''), ''))) AS text
    FROM (SELECT *, (SELECT valid FROM patterns) AS valid, (SELECT broken FROM patterns) AS broken
          FROM prescribing_files)
)
SELECT file_id, resource_name, [
    [
        if(field LIKE '"%', replace(regexp_extract(field, '(?s)^"(.*?)"?$', 1), '""', '"'), field)
        FOR field IN regexp_extract_all(
            ',' || regexp_replace(line, '\r$', ''), ',("(?:[^"]|"")*"?|[^,]*)', 1)
    ]
    FOR line IN regexp_extract_all(text, '(?:"[^"]*"?|[^"\n])+')
    IF NOT regexp_full_match(line, '[ \t]*\r?')
] AS lines
FROM decoded
