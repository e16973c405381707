-- The stream ends with the rates of the whole table.
-- uses: monthly_rates
SELECT year, month, practice_code, drug_category, items, est_list_size, items_per_1000
FROM monthly_rates
