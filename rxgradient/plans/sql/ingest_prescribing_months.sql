-- The home region's records of the newest months.
-- uses: regional_records, newest_months
SELECT * EXCLUDE (resource_name)
FROM regional_records
WHERE resource_name IN (SELECT name FROM newest_months)
