-- The directory with normalised postcodes.
SELECT nullif(upper(regexp_replace(pcds, '^[\s\v\pZ]+|[\s\v\pZ]+$', '', 'g')), '') AS postcode,
       lsoa21cd
FROM postcode_directory
