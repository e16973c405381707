-- Antidepressant rates per quintile, fallback practices included.
-- uses: placed_rates
SELECT imd_quintile, count(DISTINCT practice_code) AS practices,
       round(sum(cents) / (10 * count(cents))) / 10 AS avg_rate,
       round(min(cents) / 10) / 10 AS min_rate, round(max(cents) / 10) / 10 AS max_rate
FROM placed_rates
WHERE drug_category = 'antidepressants'
GROUP BY ALL
