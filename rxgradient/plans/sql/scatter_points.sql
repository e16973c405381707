-- The cohort's antidepressant practice-months, labelled by quintile.
-- uses: cohort
SELECT year, month, practice_code, practice_name, imd19, items_per_1000,
       'Q' || imd_quintile AS quintile_label
FROM cohort
WHERE drug_category = 'antidepressants'
