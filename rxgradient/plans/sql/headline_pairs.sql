-- The pairs behind the two headline correlations.
-- uses: rank_and_rate_by_category, exposure_and_rate
SELECT * FROM rank_and_rate_by_category WHERE subject = 'antidepressants'
UNION ALL
SELECT * FROM exposure_and_rate
