-- The antidepressant model's rows.
-- uses: category_features
SELECT * EXCLUDE (drug_category) FROM category_features WHERE drug_category = 'antidepressants'
