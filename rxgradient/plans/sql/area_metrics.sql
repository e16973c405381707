-- The map metrics per area and dashboard category.
-- uses: build_monthly_facts
SELECT drug_category, metric, lsoa21cd,
       round_even(
           if(abs(scaled - floor(scaled) - 0.5) <= 1e-7, floor(scaled) + 0.5, scaled), 0
       ) / 100 AS metric_value
FROM (
    SELECT drug_category, lsoa21cd, unnest(['items_per_1000', 'imd19', 'mean_no2']) AS metric,
           100 * unnest([avg(items_per_1000), avg(imd19), avg(mean_no2)]) AS scaled
    FROM build_monthly_facts
    WHERE lsoa21cd IS NOT NULL
      AND drug_category IN ('antidepressants', 'respiratory', 'cardiovascular', 'diabetes')
    GROUP BY drug_category, lsoa21cd
)
