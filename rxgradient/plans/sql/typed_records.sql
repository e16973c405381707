-- The records in the declared layout.
-- uses: file_records
SELECT file_id,
       nullif(fields[list_position(header, 'year_month')], '') AS year_month,
       nullif(fields[list_position(header, 'icb_name')], '') AS icb_name,
       nullif(fields[list_position(header, 'icb_code')], '') AS icb_code,
       nullif(fields[list_position(header, 'pco_name')], '') AS pco_name,
       nullif(fields[list_position(header, 'practice_code')], '') AS practice_code,
       nullif(fields[list_position(header, 'practice_name')], '') AS practice_name,
       nullif(fields[list_position(header, 'address_1')], '') AS address_1,
       nullif(fields[list_position(header, 'address_2')], '') AS address_2,
       nullif(fields[list_position(header, 'address_3')], '') AS address_3,
       nullif(fields[list_position(header, 'address_4')], '') AS address_4,
       nullif(fields[list_position(header, 'postcode')], '') AS postcode,
       nullif(fields[list_position(header, 'bnf_chemical_substance_code')], '')
           AS bnf_chemical_substance_code,
       nullif(fields[list_position(header, 'bnf_chemical_substance')], '')
           AS bnf_chemical_substance,
       nullif(fields[list_position(header, 'bnf_chapter_plus_code')], '') AS bnf_chapter_plus_code,
       nullif(fields[list_position(header, 'snomed_code')], '') AS snomed_code,
       TRY_CAST(fields[list_position(header, 'items')] AS BIGINT) AS items,
       TRY_CAST(fields[list_position(header, 'nic')] AS DECIMAL(18, 5)) AS nic,
       TRY_CAST(fields[list_position(header, 'actual_cost')] AS DECIMAL(18, 5)) AS actual_cost,
       TRY_CAST(fields[list_position(header, 'quantity')] AS DOUBLE) AS quantity,
       resource_name,
       regexp_replace(resource_name, '[^\pL\pN_]', '_', 'g') AS month_key,
       in_region
FROM file_records
