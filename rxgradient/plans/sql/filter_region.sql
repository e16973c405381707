-- The home region's prescribing rows.
SELECT * FROM prescribing
WHERE regexp_matches(lower(icb_name), 'staffordshire|qnc')
   OR regexp_matches(lower(icb_code), 'staffordshire|qnc')
