-- The stream ends with the totals of the whole table.
-- uses: monthly_prescribing
SELECT * FROM monthly_prescribing
