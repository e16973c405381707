-- Rates whose list sizes divide by the number of months loaded.
-- uses: monthly_prescribing, estimate_list_sizes
SELECT year, month, practice_code, drug_category, items,
       coalesce(round(total_items * 10 / nullif(7 * months, 0)), 6500) AS est_list_size,
       round(items * 100000 / nullif(est_list_size, 0)) / 100 AS items_per_1000, months
FROM (
    SELECT monthly_prescribing.*, total_items,
           (SELECT count(DISTINCT year * 100 + month)::INT FROM monthly_prescribing) AS months
    FROM monthly_prescribing LEFT JOIN estimate_list_sizes USING (practice_code)
)
