-- The three CSV resources of each response whose names come last.
-- uses: catalogue_resources
SELECT response_id,
       row_number() OVER (PARTITION BY response_id ORDER BY name DESC, listed_at)::INT AS position,
       name, url, month_key
FROM catalogue_resources
QUALIFY position <= 3
