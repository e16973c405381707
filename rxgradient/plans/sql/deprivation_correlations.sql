-- Rank against rate, per drug category.
-- uses: pairs=rank_and_rate_by_category, spearman_tests
SELECT subject AS drug_category, * EXCLUDE (subject) FROM spearman_tests
