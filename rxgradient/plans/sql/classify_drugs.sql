-- Every drug code with its category and volume.
-- uses: enrich_prescribing
SELECT bnf_chemical_substance_code, drug_category, count(*) AS row_count,
       sum(items)::BIGINT AS items
FROM enrich_prescribing
GROUP BY ALL
