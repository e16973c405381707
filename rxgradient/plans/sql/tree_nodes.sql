-- The delivered model, one row per node.
SELECT tree_id, unnest(nodes, recursive := true) FROM model_trees
