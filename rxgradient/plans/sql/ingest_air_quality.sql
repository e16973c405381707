-- Monthly station means, or the placeholders if there are none.
-- uses: counted_readings
SELECT station, pollutant, year, month,
       round_even(sum(millionths) / (count(*) * 10000), 0) / 100 AS mean_concentration,
       false AS is_synthetic
FROM counted_readings
GROUP BY ALL
UNION ALL
SELECT *, true FROM air_fallback WHERE NOT EXISTS (FROM counted_readings)
