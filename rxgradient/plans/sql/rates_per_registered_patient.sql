-- Monthly items per 1,000 patients of the count in force.
-- uses: monthly_prescribing
SELECT m.year, m.month, m.practice_code, drug_category, items, count_id,
       coalesce(patients, 6500) AS list_size,
       round(items * 100000 / nullif(list_size, 0)) / 100 AS items_per_1000
FROM monthly_prescribing m LEFT JOIN registered_patients r
    ON m.practice_code = r.practice_code AND patients >= 0
    AND r.year * 1000 + r.month <= m.year * 1000 + m.month
QUALIFY 1 = row_number() OVER (
    PARTITION BY m.year, m.month, m.practice_code, drug_category
    ORDER BY r.year DESC, r.month DESC, published_at DESC, count_id DESC)
