-- Station months per pollutant and year, and how many are placeholders.
-- uses: ingest_air_quality
SELECT pollutant, year, count(*) AS total_rows, count(*) FILTER (is_synthetic) AS synthetic_rows
FROM ingest_air_quality
GROUP BY ALL
