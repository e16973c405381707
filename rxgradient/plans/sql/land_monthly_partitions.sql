-- Totals per source month and month prescribed.
SELECT regexp_replace(resource_name, '[^\pL\pN_]', '_', 'g') AS month_key, year_month,
       count(*) AS row_count, sum(items)::BIGINT AS items, sum(nic)::DECIMAL(28, 5) AS nic,
       sum(actual_cost)::DECIMAL(28, 5) AS actual_cost
FROM prescribing
GROUP BY ALL
