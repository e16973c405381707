-- Every prescribing row with its year, month and drug category.
SELECT year_month,
       if(regexp_full_match(left(year_month, 4), '[0-9]+'), left(year_month, 4), NULL)::INT AS year,
       if(regexp_full_match(right(year_month, 2), '[0-9]+'), right(year_month, 2), NULL)::INT
           AS month,
       practice_code, practice_name, postcode, icb_name, icb_code,
       bnf_chemical_substance_code, bnf_chemical_substance, bnf_chapter_plus_code,
       -- Code prefix and category; the first match wins.
       CASE
           WHEN bnf_chemical_substance_code LIKE '0403%' THEN 'antidepressants'
           WHEN bnf_chemical_substance_code LIKE '0402%' THEN 'antipsychotics'
           WHEN bnf_chemical_substance_code LIKE '0401%' THEN 'hypnotics_anxiolytics'
           WHEN bnf_chemical_substance_code LIKE '0404%' THEN 'cns_stimulants'
           WHEN bnf_chemical_substance_code LIKE '0408%' THEN 'antiepileptics'
           WHEN bnf_chemical_substance_code LIKE '0407%' THEN 'analgesics'
           WHEN bnf_chemical_substance_code LIKE '02%' THEN 'cardiovascular'
           WHEN bnf_chemical_substance_code LIKE '0601%' THEN 'diabetes'
           WHEN bnf_chemical_substance_code LIKE '06%' THEN 'endocrine'
           WHEN bnf_chemical_substance_code LIKE '03%' THEN 'respiratory'
           WHEN bnf_chemical_substance_code LIKE '01%' THEN 'gastro_intestinal'
           WHEN bnf_chemical_substance_code LIKE '10%' THEN 'musculoskeletal'
           WHEN bnf_chemical_substance_code LIKE '05%' THEN 'infections'
           WHEN bnf_chemical_substance_code LIKE '09%' THEN 'nutrition_blood'
           WHEN bnf_chemical_substance_code LIKE '13%' THEN 'dermatology'
           ELSE 'other'
       END AS drug_category,
       items, nic, actual_cost, quantity, snomed_code
FROM prescribing
