-- The pairs behind the deprivation correlations.
-- uses: practice_ranks
SELECT drug_category AS subject, imd19 AS x, mean_rate AS y FROM practice_ranks
