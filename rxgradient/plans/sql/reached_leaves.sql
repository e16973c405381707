-- The leaf that each of the model's rows reaches in each tree.
-- uses: model_features, tree_nodes
WITH RECURSIVE walk AS (
    SELECT *, unnest((SELECT list(tree_id) FROM model_trees)) AS tree_id, 0 AS node
    FROM model_features
    UNION ALL
    SELECT walk.* EXCLUDE (node),
           if(CASE feature WHEN 'imd19' THEN imd19 WHEN 'imd_quintile' THEN imd_quintile
                           WHEN 'mean_no2' THEN mean_no2 ELSE mean_pm25 END <= threshold,
              left_node, right_node)
    FROM walk JOIN tree_nodes USING (tree_id, node)
    WHERE feature IS NOT NULL
)
SELECT year, month, practice_code, label, tree_id, leaf_value
FROM walk JOIN tree_nodes USING (tree_id, node)
WHERE feature IS NULL
