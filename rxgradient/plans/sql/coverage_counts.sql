-- What the facts and the cohort cover.
-- uses: placed_rates
SELECT (SELECT count(*) FROM prescribing) AS prescribing_rows, count(*) AS fact_rows,
       count(DISTINCT practice_code) AS practices, count(DISTINCT lsoa21cd) AS areas,
       count(DISTINCT year * 100 + month) AS months, count(imd19) AS cohort_rows,
       count(DISTINCT practice_code) FILTER (imd19 IS NOT NULL) AS cohort_practices
FROM placed_rates
