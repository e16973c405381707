-- The register of practices.
SELECT practice_code AS organisation_code, max(practice_name) AS name,
       max(address_1) AS address_1, max(address_2) AS address_2,
       max(address_3) AS address_3, max(address_4) AS address_4,
       max(postcode) AS postcode, max(icb_name) AS icb_name, max(icb_code) AS icb_code,
       max(pco_name) AS pco_name, count(*) AS prescribing_rows
FROM prescribing
WHERE practice_code IS NOT NULL
GROUP BY practice_code
