-- Practices per quintile.
-- uses: practice_deprivation
SELECT imd_quintile, count(*) AS practices, count(*) - count(imd19) AS fallback_practices,
       min(imd19) AS min_imd19, max(imd19) AS max_imd19
FROM practice_deprivation
GROUP BY ALL
