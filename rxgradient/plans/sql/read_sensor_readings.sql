-- One row per dated line and pollutant.
-- uses: sensor_grids, sensor_file_audit
SELECT file_name, station, pollutant,
       try_strptime(replace(
           regexp_extract(cells[1], '^(\d\d?[-/]\d\d?[-/]\d{4})( |$)', 1), '/', '-'
       ), '%d-%m-%Y')::DATE AS reading_date,
       if(regexp_full_match(cells[place], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d\d?)?'),
          cells[place], NULL)::DOUBLE AS concentration
FROM (SELECT file_name, station, unnest(data) AS cells FROM sensor_grids)
JOIN (
    SELECT file_name, unnest(['NO2', 'PM25']) AS pollutant,
           unnest([no2_column, pm25_column]) AS place
    FROM sensor_file_audit
) USING (file_name)
WHERE place IS NOT NULL AND reading_date IS NOT NULL
