-- Every mapped area's value and class under every choice.
-- uses: area_metrics, read_boundaries
SELECT drug_category, metric, lsoa21cd, lsoa21nm, coalesce(known.metric_value, 0) AS metric_value,
       cents IS NOT NULL AS has_data,
       CASE WHEN high = low THEN 1
            WHEN cents = high THEN 6
            ELSE 1 + 6 * (cents - low) // (high - low) END::INT AS map_class
FROM (
    SELECT *, unnest(['items_per_1000', 'imd19', 'mean_no2']) AS metric
    FROM (
        SELECT lsoa21cd, lsoa21nm,
               unnest(['antidepressants', 'respiratory', 'cardiovascular', 'diabetes'])
                   AS drug_category
        FROM read_boundaries
    )
)
LEFT JOIN (
    SELECT *, min(cents) OVER choice AS low, max(cents) OVER choice AS high
    FROM (SELECT *, round(metric_value * 100)::BIGINT AS cents FROM area_metrics)
    WHERE cents IS NOT NULL
    WINDOW choice AS (PARTITION BY drug_category, metric)
) AS known USING (drug_category, metric, lsoa21cd)
