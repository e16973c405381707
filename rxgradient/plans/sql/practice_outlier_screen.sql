-- The antidepressant screen.
-- uses: category_screens
SELECT * EXCLUDE (drug_category) FROM category_screens WHERE drug_category = 'antidepressants'
