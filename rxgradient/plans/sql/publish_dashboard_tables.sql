-- The sizes of the four dashboard tables when they are published to an empty store.
-- uses: build_monthly_facts, quintile_category_rates, practice_dimension, read_boundaries
SELECT 'facts' AS table_name, 0::BIGINT AS rows_before, count(*) AS rows_after, 21 AS column_count
FROM build_monthly_facts
UNION ALL
SELECT 'quintile_rates', 0, count(*), 3 FROM quintile_category_rates
UNION ALL
SELECT 'practices', 0, count(*), 11 FROM practice_dimension
UNION ALL
SELECT 'boundaries', 0, count(*), 4 FROM read_boundaries
