-- Whether each sensor file is usable, and where it keeps each pollutant.
-- uses: sensor_grids
SELECT file_name, station, status, if(status = 'ok', len(data), NULL) AS data_lines,
       list_position([
           status = 'ok' AND regexp_matches(name, 'no2|nitrogen dioxide') FOR name IN header
       ], true) AS no2_column,
       list_position([
           status = 'ok' AND regexp_matches(name, 'pm2\.5|pm25|particulate matter < 2\.5')
           FOR name IN header
       ], true) AS pm25_column
FROM sensor_grids
