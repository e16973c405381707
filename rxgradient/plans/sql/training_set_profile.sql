-- The size and target range of the model's rows.
-- uses: model_features, practice_outlier_screen
SELECT count(*) AS row_count, count(DISTINCT practice_code) AS practices, 4 AS feature_count,
       (SELECT count(*) FROM practice_outlier_screen WHERE excluded) AS excluded_practices,
       min(items_per_1000) AS min_rate, max(items_per_1000) AS max_rate,
       min(label) AS min_label, max(label) AS max_label
FROM model_features
