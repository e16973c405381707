-- Totals per month, practice and drug category.
-- uses: enrich_prescribing
SELECT year, month, practice_code,
       max(COLUMNS(['practice_name', 'postcode', 'icb_name', 'icb_code'])),
       drug_category, sum(items)::BIGINT AS items,
       sum(COLUMNS(['nic', 'actual_cost']))::DECIMAL(28, 5),
       count(DISTINCT bnf_chemical_substance_code) AS unique_substances
FROM enrich_prescribing
GROUP BY ALL
