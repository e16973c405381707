-- The national table after downloaded months have replaced or joined the loaded ones.
-- uses: typed_records
SELECT resource_name,
       CASE WHEN fresh.n IS NULL THEN 'kept' WHEN loaded.n IS NULL THEN 'added'
            ELSE 'replaced' END AS action,
       coalesce(loaded.n, 0) AS rows_before, coalesce(fresh.n, loaded.n) AS rows_after,
       if(fresh.n IS NULL, loaded.items, fresh.items)::BIGINT AS items,
       if(fresh.n IS NULL, loaded.nic, fresh.nic)::DECIMAL(28, 5) AS nic
FROM (
    SELECT resource_name, count(*) AS n, sum(items) AS items, sum(nic) AS nic
    FROM prescribing
    GROUP BY ALL
) AS loaded
FULL JOIN (
    SELECT resource_name, count(*) AS n, sum(items) AS items, sum(nic) AS nic
    FROM typed_records
    GROUP BY ALL
) AS fresh USING (resource_name)
