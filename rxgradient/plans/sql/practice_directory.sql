-- Practice names in order, each with its lowest code.
-- uses: practice_dimension
SELECT name, row_number() OVER (ORDER BY name) AS position,
       min(organisation_code) AS organisation_code, count(*) AS practices
FROM practice_dimension
WHERE name IS NOT NULL
GROUP BY name
