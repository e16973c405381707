-- The number and mean of each station's readings per pollutant and month.
-- uses: counted_readings
SELECT station, pollutant, year, month, count(*) AS readings,
       round_even(sum(millionths) / (count(*) * 10000), 0) / 100 AS mean_concentration
FROM counted_readings
GROUP BY ALL
