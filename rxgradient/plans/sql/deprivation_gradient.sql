-- The antidepressant bars, each as a multiple of quintile 5.
-- uses: quintile_category_rates
SELECT imd_quintile, 'Q' || imd_quintile AS label, avg_rate,
       round_even(100 * cents / nullif(max(cents) FILTER (imd_quintile = 5) OVER (), 0), 0) / 100
           AS times_q5
FROM (SELECT *, round(avg_rate * 100) AS cents FROM quintile_category_rates)
WHERE drug_category = 'antidepressants'
