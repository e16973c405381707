-- The archive and the current files as two loads, each with its own fallback.
-- uses: counted_readings
WITH measured AS (
    SELECT if(regexp_matches(file_name, '_202[34]\.csv$'), 'archive', 'current') AS load_name,
           station, pollutant, year, month,
           round_even(sum(millionths) / (count(*) * 10000), 0) / 100 AS mean_concentration
    FROM counted_readings
    GROUP BY ALL
)
SELECT *, false AS is_synthetic FROM measured
UNION ALL
SELECT *, true
FROM (SELECT unnest(['archive', 'current']) AS load_name, * FROM air_fallback)
WHERE load_name NOT IN (SELECT load_name FROM measured)
