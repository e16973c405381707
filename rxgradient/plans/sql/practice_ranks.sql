-- Mean positions by rate and by deprivation within each drug category.
-- uses: cohort
SELECT *,
       (rank() OVER by_rate + count(*) OVER by_rate) / 2 AS rate_rank,
       (rank() OVER by_rank + count(*) OVER by_rank) / 2 AS deprivation_rank
FROM (
    SELECT practice_code, drug_category, sum(cents) / (100 * count(cents)) AS mean_rate, imd19
    FROM cohort
    WHERE cents IS NOT NULL
    GROUP BY ALL
)
WINDOW by_rate AS (PARTITION BY drug_category ORDER BY mean_rate),
       by_rank AS (PARTITION BY drug_category ORDER BY imd19)
