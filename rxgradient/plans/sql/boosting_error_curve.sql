-- The delivered model's error after each tree.
-- uses: reached_leaves
SELECT tree_id, row_number() OVER (ORDER BY tree_id)::INT AS trees_used,
       sqrt(avg(miss ^ 2)) AS rmse, avg(abs(miss)) AS mae_log
FROM model_trees
LEFT JOIN (
    SELECT tree_id,
           label - sum(leaf_value) OVER (PARTITION BY year, month, practice_code ORDER BY tree_id)
               AS miss
    FROM reached_leaves
) USING (tree_id)
GROUP BY tree_id
