-- The stream ends with the register of the whole table.
-- uses: practice_dimension
SELECT * FROM practice_dimension
