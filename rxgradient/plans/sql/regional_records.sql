-- The home region's records, as the landing jobs show them.
-- uses: typed_records
SELECT month_key, file_id, year_month, icb_code, practice_code, practice_name,
       bnf_chemical_substance_code, items, nic, actual_cost, resource_name
FROM typed_records
WHERE in_region
