-- The size and columns of the flat inputs.
SELECT 'prescribing' AS table_name, (SELECT count(*) FROM prescribing) AS row_count,
       count(*)::INT AS column_count, string_agg(column_name, ',') AS column_names
FROM (DESCRIBE prescribing)
UNION ALL
SELECT 'postcode_directory' AS table_name, (SELECT count(*) FROM postcode_directory) AS row_count,
       count(*)::INT AS column_count, string_agg(column_name, ',') AS column_names
FROM (DESCRIBE postcode_directory)
UNION ALL
SELECT 'area_crosswalk' AS table_name, (SELECT count(*) FROM area_crosswalk) AS row_count,
       count(*)::INT AS column_count, string_agg(column_name, ',') AS column_names
FROM (DESCRIBE area_crosswalk)
UNION ALL
SELECT 'deprivation' AS table_name, (SELECT count(*) FROM deprivation) AS row_count,
       count(*)::INT AS column_count, string_agg(column_name, ',') AS column_names
FROM (DESCRIBE deprivation)
UNION ALL
SELECT 'air_fallback' AS table_name, (SELECT count(*) FROM air_fallback) AS row_count,
       count(*)::INT AS column_count, string_agg(column_name, ',') AS column_names
FROM (DESCRIBE air_fallback)
