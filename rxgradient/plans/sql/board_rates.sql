-- The cohort's antidepressant rates with their board and its own quintile.
-- uses: board_practices, cohort
SELECT board_practices.*, practice_name, cents
FROM cohort JOIN board_practices USING (practice_code)
WHERE drug_category = 'antidepressants' AND cents IS NOT NULL
