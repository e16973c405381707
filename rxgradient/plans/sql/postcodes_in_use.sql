-- The directory's rows for the postcodes of practices.
-- uses: directory_postcodes, practice_postcodes
SELECT * FROM directory_postcodes WHERE postcode IN (SELECT postcode FROM practice_postcodes)
