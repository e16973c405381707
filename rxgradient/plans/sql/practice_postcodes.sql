-- Each practice's normalised postcode.
-- uses: practice_dimension
SELECT organisation_code,
       nullif(upper(regexp_replace(postcode, '^[\s\v\pZ]+|[\s\v\pZ]+$', '', 'g')), '') AS postcode
FROM practice_dimension
