-- The home region's loaded rows, and its records of the newest months that were not loaded.
-- uses: filter_region, typed_records, newest_months
SELECT * FROM filter_region
UNION ALL BY NAME
SELECT * FROM typed_records
WHERE in_region AND resource_name IN (SELECT name FROM newest_months)
  AND month_key NOT IN (
      SELECT regexp_replace(resource_name, '[^\pL\pN_]', '_', 'g') FROM filter_region
  )
