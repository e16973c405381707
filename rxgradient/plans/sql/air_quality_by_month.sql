-- The mean over stations per month and pollutant.
-- uses: ingest_air_quality
SELECT year, month,
       avg(mean_concentration) FILTER (pollutant = 'NO2') AS mean_no2,
       bool_or(is_synthetic) FILTER (pollutant = 'NO2') AS no2_synthetic,
       avg(mean_concentration) FILTER (pollutant = 'PM25') AS mean_pm25,
       bool_or(is_synthetic) FILTER (pollutant = 'PM25') AS pm25_synthetic
FROM ingest_air_quality
GROUP BY ALL
