-- The delivered model's prediction for each row.
-- uses: reached_leaves
SELECT year, month, practice_code, label, sum(leaf_value) AS prediction,
       exp(sum(leaf_value)) - 1 AS predicted_rate, label - sum(leaf_value) AS residual
FROM reached_leaves
GROUP BY year, month, practice_code, label
