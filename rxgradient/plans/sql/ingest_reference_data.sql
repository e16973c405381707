-- The sizes of the stored ranks, outlines and practices.
-- uses: ingest_deprivation, ingest_boundaries, practice_dimension
SELECT 'deprivation' AS output_name, count(*) AS row_count,
       count(DISTINCT lsoa11cd) AS distinct_codes
FROM ingest_deprivation
UNION ALL
SELECT 'boundaries', count(*), count(DISTINCT lsoa21cd) FROM ingest_boundaries
UNION ALL
SELECT 'practices', count(*), count(DISTINCT organisation_code) FROM practice_dimension
