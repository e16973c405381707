-- The readings that have a value, in millionths.
-- uses: read_sensor_readings
SELECT file_name, station, pollutant, year(reading_date)::INT AS year,
       month(reading_date)::INT AS month, round(concentration * 1e6)::BIGINT AS millionths
FROM read_sensor_readings
WHERE concentration IS NOT NULL
