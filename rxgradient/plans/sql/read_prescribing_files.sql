-- Every record of the downloaded files.
-- uses: typed_records
SELECT * EXCLUDE (resource_name, month_key, in_region) FROM typed_records
