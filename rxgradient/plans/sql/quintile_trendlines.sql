-- The least-squares line of rate on rank per quintile.
-- uses: scatter_points
SELECT quintile_label, count(*) AS n,
       if(min(imd19) < max(imd19), regr_slope(items_per_1000, imd19), NULL) AS slope,
       if(min(imd19) < max(imd19), regr_intercept(items_per_1000, imd19), NULL) AS intercept,
       if(min(imd19) < max(imd19), regr_r2(items_per_1000, imd19), NULL) AS r2
FROM scatter_points
WHERE items_per_1000 IS NOT NULL
GROUP BY ALL
