-- Monthly totals with items per 1,000 estimated patients.
-- uses: monthly_prescribing, estimate_list_sizes
SELECT *, round(items * 100000 / nullif(est_list_size, 0)) / 100 AS items_per_1000
FROM (
    SELECT monthly_prescribing.*, coalesce(est_list_size, 6500) AS est_list_size
    FROM monthly_prescribing LEFT JOIN estimate_list_sizes USING (practice_code)
)
