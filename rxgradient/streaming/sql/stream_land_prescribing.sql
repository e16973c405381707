-- The home region's records of every downloaded file.
-- uses: regional_records
SELECT * EXCLUDE (resource_name) FROM regional_records
